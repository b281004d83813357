-- uses: panel_demand
SELECT count(*) AS row_count, quantile_cont(demand, 0.99) AS p99_demand,
       count(*) FILTER (demand > (SELECT quantile_cont(demand, 0.99) FROM panel_demand)) AS rows_above
FROM panel_demand

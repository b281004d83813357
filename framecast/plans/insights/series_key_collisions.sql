-- uses: panel_demand
SELECT region_code, grid_value, count(DISTINCT series) AS series_count,
       count(DISTINCT style_code) AS style_count,
       count(DISTINCT month_start) FILTER (in_month > 1) AS clash_months, max(in_month) AS max_rows_per_month
FROM (SELECT *, count(*) OVER (PARTITION BY region_code, grid_value, month_start) AS in_month FROM panel_demand)
GROUP BY region_code, grid_value
HAVING max(in_month) > 1

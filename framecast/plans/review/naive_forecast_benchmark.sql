-- uses: training_rows
WITH history AS (
    SELECT forecast_id, t.region_code, forecast_quantity, demand_4m, p.demand,
           date_diff('month', p.month_start, t.month_start) AS age
    FROM issued_forecasts NATURAL JOIN training_rows t JOIN panel_demand p USING (series)
), compared AS (
    SELECT forecast_id, region_code, forecast_quantity, demand_4m,
           sum(demand) FILTER (age <= 3) AS recent, sum(demand) FILTER (age >= 8) AS last_year
    FROM history
    WHERE age BETWEEN 0 AND 3 OR age BETWEEN 8 AND 11
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT region_code, count(*) AS forecast_count,
       avg(abs(greatest(forecast_quantity, 0) - demand_4m)) AS plan_mae,
       avg(abs(greatest(recent, 0) - demand_4m)) AS recent_mae,
       avg(abs(greatest(last_year, 0) - demand_4m)) AS last_year_mae,
       1 - plan_mae / nullif(least(recent_mae, last_year_mae), 0) AS skill
FROM compared
GROUP BY region_code

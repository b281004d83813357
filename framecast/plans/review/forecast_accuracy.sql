-- uses: forecast_context_join
SELECT scope_name, value_text, count(*) AS forecast_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT greatest(forecast_quantity, 0) - demand_4m AS miss,
           unnest(['all', 'region_code', 'brand_name', 'month_start']) AS scope_name,
           unnest(['all', region_code, coalesce(brand_name, 'missing'), month_start::VARCHAR]) AS value_text
    FROM forecast_context_join
    WHERE demand_4m IS NOT NULL
)
GROUP BY scope_name, value_text

-- uses: forecast_context_join
WITH errors AS (
    SELECT forecast_id, style_text, region_code, month_start, forecast_quantity, demand_4m,
           forecast_quantity - demand_4m AS forecast_error
    FROM forecast_context_join WHERE demand_4m IS NOT NULL
), ranked AS (
    SELECT 'lowest' AS direction, (row_number() OVER (ORDER BY forecast_error, forecast_id))::INT AS error_rank, *
    FROM errors
    UNION ALL
    SELECT 'highest', (row_number() OVER (ORDER BY forecast_error DESC, forecast_id))::INT, * FROM errors
)
SELECT * FROM ranked WHERE error_rank <= 10

SELECT month_start, region_code,
       (row_number() OVER (PARTITION BY month_start, region_code ORDER BY forecast_quantity DESC, forecast_id))::INT
           AS queue_rank,
       forecast_id, style_text, forecast_quantity
FROM issued_forecasts
QUALIFY queue_rank <= 5

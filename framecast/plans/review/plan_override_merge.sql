-- uses: latest_verdicts
SELECT forecast_id, style_text, region_code, month_start, forecast_quantity, reply_id,
       coalesce(review_status, 'unreviewed') AS review_status,
       coalesce(reviewed_quantity, forecast_quantity) AS final_quantity
FROM issued_forecasts LEFT JOIN latest_verdicts USING (forecast_id)

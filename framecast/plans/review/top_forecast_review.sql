-- uses: forecast_context_join, latest_verdicts
WITH chosen AS (
    SELECT (row_number() OVER (ORDER BY demand_4m DESC, forecast_id))::INT AS review_rank,
           forecast_id, style_text, color_base, color_finish, region_code, month_start, demand_4m,
           forecast_quantity, coalesce(review_status, 'failed') AS review_status,
           coalesce(reviewed_quantity, forecast_quantity) AS reviewed_quantity, reasoning
    FROM forecast_context_join LEFT JOIN latest_verdicts USING (forecast_id)
    WHERE demand_4m IS NOT NULL
    QUALIFY review_rank <= 5
)
SELECT *, avg(abs(forecast_quantity - demand_4m)) OVER () AS mae_before,
       avg(abs(reviewed_quantity - demand_4m)) OVER () AS mae_after
FROM chosen

-- uses: plan_override_merge, forecast_context_join
WITH errors AS (
    SELECT review_status, abs(p.forecast_quantity - demand_4m) AS issued, abs(final_quantity - demand_4m) AS final
    FROM plan_override_merge p JOIN forecast_context_join USING (forecast_id)
    WHERE demand_4m IS NOT NULL
), scopes AS (
    SELECT 'all' AS scope_name, count(*) AS forecast_count, avg(issued) AS mae_before, avg(final) AS mae_after
    FROM errors
    UNION ALL
    SELECT 'reviewed', count(*), avg(issued), avg(final) FROM errors WHERE review_status <> 'unreviewed'
)
SELECT *, mae_before - mae_after AS gain, coalesce(gain > 0, false) AS improved FROM scopes

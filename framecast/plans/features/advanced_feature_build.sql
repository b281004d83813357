-- uses: training_rows
WITH readings AS (
    FROM (SELECT DISTINCT month_start, COLUMNS('^(glasses|sunglasses|trend_.*)$')::DOUBLE FROM training_rows)
    UNPIVOT INCLUDE NULLS (x FOR signal IN (COLUMNS(* EXCLUDE (month_start))))
), lagged AS (
    SELECT month_start, signal,
           coalesce(lag(x, 3) OVER months, 0) AS l3, coalesce(lag(x, 6) OVER months, 0) AS l6,
           coalesce((x - l3) / (nullif(l3, 0) + 1e-9), 0) AS m3,
           coalesce((x - l6) / (nullif(l6, 0) + 1e-9), 0) AS m6
    FROM readings
    WINDOW months AS (PARTITION BY signal ORDER BY month_start)
), history AS (
    FROM lagged PIVOT (
        max(l3) AS lag3, max(l6) AS lag6, max(m3) AS momentum_3m, max(m6) AS momentum_6m
        FOR signal IN (
            glasses, sunglasses, trend_acetate_eyewear, trend_metal_eyewear, trend_benefit_eyewear,
            trend_velquor_frames, trend_lumbrezza_frames, trend_ondrix_bay_frames
        )
    )
)
SELECT series.*, month_start, lookalike_id, demand_4m,
       count(*) OVER (PARTITION BY month_start, lookalike_id) AS sibling_density, history.* EXCLUDE (month_start)
FROM training_rows
JOIN history USING (month_start)

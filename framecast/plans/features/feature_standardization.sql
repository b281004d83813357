-- uses: split_rows
WITH readings AS (
    FROM (
        SELECT series, month_start, split_name, COLUMNS('^(trend_|is_(summer|holiday|insurance))')::DOUBLE
        FROM split_rows
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (series, month_start, split_name))))
), fitted AS (
    SELECT feature, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS deviation
    FROM readings WHERE split_name = 'train' GROUP BY feature
), scaled AS (
    SELECT series.*, month_start, split_name, 'z_' || feature AS name, coalesce((x - mean) / deviation, 0) AS z
    FROM readings LEFT JOIN fitted USING (feature)
)
FROM scaled PIVOT (max(z) FOR name IN (
    z_trend_acetate_eyewear, z_trend_metal_eyewear, z_trend_benefit_eyewear,
    z_trend_velquor_frames, z_trend_lumbrezza_frames, z_trend_ondrix_bay_frames,
    z_is_summer, z_is_holiday_season, z_is_insurance_reset
))

-- uses: training_rows
SELECT attribute_name, value_text, segment, count(*) AS row_count, avg(demand) AS mean_demand,
       stddev_samp(demand) AS stddev_demand, 1.96 * stddev_demand / sqrt(row_count) AS margin_95
FROM (
    SELECT segment, demand, brand_name, color_base, color_finish, shape, frame_type, frame_size,
           COLUMNS(['is_summer', 'is_holiday_season', 'is_insurance_reset'])::VARCHAR
    FROM training_rows
) UNPIVOT (value_text FOR attribute_name IN (COLUMNS(* EXCLUDE (segment, demand))))
GROUP BY attribute_name, value_text, segment

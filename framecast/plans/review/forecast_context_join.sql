-- uses: training_table_build
SELECT f.*, frame_size, color_base, color_finish, segment, brand_name, shape, frame_type, material,
       trend_benefit_eyewear, trend_metal_eyewear, demand_4m
FROM issued_forecasts f
NATURAL LEFT JOIN training_table_build

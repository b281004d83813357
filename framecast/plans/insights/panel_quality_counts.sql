-- uses: monthly_demand_build
SELECT month_start, count(*) AS row_count,
       count(*) FILTER (demand = 0) AS zero_rows,
       count(*) FILTER (demand < 0) AS negative_rows,
       count(*) FILTER (frame_size = 'Unknown') AS unknown_size_rows,
       count(*) FILTER (color_base = 'Unknown') AS unknown_color_rows,
       count(*) FILTER (color_finish = 'Unknown') AS unknown_finish_rows,
       count(*) FILTER (brand_name IS NULL) AS no_brand_rows
FROM monthly_demand_build
GROUP BY month_start

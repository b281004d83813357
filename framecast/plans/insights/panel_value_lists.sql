-- uses: monthly_demand_build
SELECT 'color_text' AS column_name, color_text AS value_text, count(*) AS row_count
FROM monthly_demand_build GROUP BY color_text
UNION ALL
SELECT 'frame_size', frame_size, count(*) FROM monthly_demand_build GROUP BY frame_size

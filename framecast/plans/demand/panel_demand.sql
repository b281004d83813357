-- uses: report_unpivot
-- Demand per series and month. The struct `series` repeats the seven descriptors as one value.
SELECT collection_code, brand_line, material_no, style_code, grid_value, style_text, region_code,
       month_start, coalesce(sum(demand), 0) AS demand,
       struct_pack(collection_code, brand_line, material_no, style_code, grid_value, style_text, region_code)
           AS series
FROM report_unpivot
WHERE list_count([collection_code, brand_line, material_no, style_code, grid_value, style_text, region_code]) = 7
GROUP BY ALL

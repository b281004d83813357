-- uses: dated_lines
-- The dated lines that have all descriptors, with those repeated in the struct `series`.
SELECT *, struct_pack(collection_code, brand_line, material_no, style_code, grid_value, style_text, region_code)
              AS series
FROM dated_lines
WHERE list_count([collection_code, brand_line, material_no, style_code, grid_value, style_text, region_code]) = 7

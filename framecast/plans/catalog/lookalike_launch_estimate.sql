-- uses: catalog_harmonization, training_rows
SELECT workbook_id, sheet_name, row_no, brand_name, color_base, material,
       count(demand_4m) AS lookalike_rows, count(DISTINCT t.style_code) AS lookalike_styles,
       avg(demand_4m) AS mean_demand_4m
FROM catalog_harmonization
LEFT JOIN training_rows t USING (brand_name, color_base, material)
GROUP BY ALL

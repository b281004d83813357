-- uses: product_facts
SELECT * EXCLUDE (product)
FROM (SELECT DISTINCT brand_line, material_no, style_text FROM demand_lines)
JOIN product_facts ON product = to_json([brand_line, material_no, style_text])

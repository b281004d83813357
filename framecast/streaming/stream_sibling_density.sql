-- uses: booked_lines, product_facts
SELECT month_start, lookalike_id, count(DISTINCT series) AS sibling_density
FROM booked_lines
JOIN product_facts ON product = to_json([brand_line, material_no, style_text])
GROUP BY month_start, lookalike_id

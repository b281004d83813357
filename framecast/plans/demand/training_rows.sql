-- uses: panel_demand, product_facts, monthly_signal_table, style_dimension_dedupe
-- The training table, still with its `series` struct.
SELECT * EXCLUDE (product, entry_id, entry_count, variant_count),
       (month(month_start) BETWEEN 6 AND 8)::INT AS is_summer,
       (month(month_start) >= 11)::INT AS is_holiday_season,
       (month(month_start) = 1)::INT AS is_insurance_reset,
       sum(demand) OVER next_four AS demand_4m
FROM panel_demand
JOIN product_facts ON product = to_json([brand_line, material_no, style_text])
LEFT JOIN monthly_signal_table USING (month_start)
LEFT JOIN style_dimension_dedupe USING (style_code)
WINDOW next_four AS (PARTITION BY series ORDER BY month_start ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING)
QUALIFY count(*) OVER next_four = 4

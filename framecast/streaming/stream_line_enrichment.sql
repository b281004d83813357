-- uses: dated_lines, product_facts, style_dimension_dedupe, monthly_signal_table
SELECT line_id, style_code, region_code, month_start, quantity,
       frame_size, color_base, color_finish, segment, brand_tier, lookalike_id, material, shape, frame_type,
       (month(month_start) BETWEEN 6 AND 8)::INT AS is_summer,
       (month(month_start) >= 11)::INT AS is_holiday_season,
       (month(month_start) = 1)::INT AS is_insurance_reset,
       glasses, sunglasses, trend_acetate_eyewear, trend_metal_eyewear, trend_benefit_eyewear,
       trend_velquor_frames, trend_lumbrezza_frames, trend_ondrix_bay_frames
FROM dated_lines
JOIN product_facts ON product = to_json([brand_line, material_no, style_text])
LEFT JOIN style_dimension_dedupe USING (style_code)
LEFT JOIN monthly_signal_table USING (month_start)

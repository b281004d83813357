-- uses: product_facts, monthly_signal_table
-- The eight lines about each forecast that its prompt must contain.
SELECT forecast_id, concat_ws(chr(10),
    'Style: ' || coalesce(style_text, 'Unknown'),
    'Color: ' || color_base,
    'Finish: ' || color_finish,
    'Region: ' || coalesce(region_code, 'Unknown'),
    'Month: ' || month_start,
    'Benefit index: ' || coalesce(trunc(trend_benefit_eyewear), 0)::HUGEINT,
    'Metal index: ' || coalesce(trunc(trend_metal_eyewear), 0)::HUGEINT,
    'Forecast: ' || forecast_quantity
) AS facts
FROM issued_forecasts
JOIN product_facts ON product = to_json([brand_line, material_no, style_text])
LEFT JOIN monthly_signal_table USING (month_start)

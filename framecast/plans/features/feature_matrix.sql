-- uses: chronological_split, feature_standardization, target_encoding, one_hot_encoding
SELECT collection_code, brand_line, material_no, style_code, grid_value, style_text, region_code, month_start,
       split_name, greatest(demand_4m, 0) AS label_value,
       list_value(*COLUMNS('^z_'), lookalike_encoded, style_encoded)
           || [list_contains(active_slots, slot)::DOUBLE FOR slot IN range(slot_count)] AS features
FROM chronological_split
NATURAL JOIN feature_standardization
NATURAL JOIN target_encoding
NATURAL JOIN one_hot_encoding

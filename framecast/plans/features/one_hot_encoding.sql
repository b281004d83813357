-- uses: split_rows
WITH categories AS (
    SELECT series, month_start, split_name, unnest(range(6)) AS feature_no,
           unnest(['brand_tier', 'shape', 'frame_type', 'color_base', 'color_finish', 'material']) AS feature,
           unnest([coalesce(x, 'missing')
                   FOR x IN [brand_tier, shape, frame_type, color_base, color_finish, material]]) AS category
    FROM split_rows
), vocabulary AS (
    SELECT feature, category, (row_number() OVER (ORDER BY feature_no, category) - 1)::INT AS slot
    FROM categories WHERE split_name = 'train' GROUP BY feature_no, feature, category
), slots AS (
    SELECT series, month_start, split_name,
           list(slot ORDER BY slot) FILTER (slot IS NOT NULL) AS found_slots,
           list(feature || '_' || category ORDER BY slot) FILTER (slot IS NOT NULL) AS found_names
    FROM categories LEFT JOIN vocabulary USING (feature, category)
    GROUP BY ALL
)
SELECT series.*, month_start, split_name, (SELECT count(*)::INT FROM vocabulary) AS slot_count,
       coalesce(found_slots, []) AS active_slots, coalesce(found_names, []) AS active_names
FROM slots

-- uses: catalog_harmonization, training_rows
WITH both_sides AS (
    SELECT true AS is_new, brand_name, segment, color_base, color_finish, shape, material, frame_type
    FROM catalog_harmonization
    UNION ALL
    SELECT false, brand_name, segment, color_base, color_finish, shape, material, frame_type
    FROM training_rows
)
SELECT feature_name, coalesce(label, 'missing') AS value_text, count(*) AS line_count
FROM both_sides UNPIVOT INCLUDE NULLS (label FOR feature_name IN (COLUMNS(* EXCLUDE (is_new))))
GROUP BY feature_name, value_text
HAVING bool_and(is_new)

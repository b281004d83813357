-- uses: style_text_parts, catalog_cells
-- The family, finish and multicolour flag of every colour name in the inputs.
WITH names AS (
    SELECT color_text FROM style_text_parts
    UNION SELECT cell FROM catalog_cells WHERE column_name = 'COLORDESCRIPTION' AND cell IS NOT NULL
), tokenised AS (
    SELECT color_text, upper(color_text) AS name,
           regexp_replace(color_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') = '' AS is_blank,
           [regexp_replace(token, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            FOR token IN regexp_split_to_array(upper(color_text), '[/-]')] AS tokens
    FROM names
)
SELECT color_text,
       CASE WHEN is_blank THEN NULL
            WHEN tokens[1] = '' THEN 'Don''t know'
            ELSE coalesce((
                SELECT arg_min(color_family, rule_no) FROM color_rules
                WHERE contains(tokens[1], keyword) AND NOT coalesce(contains(tokens[1], unless_text), false)
            ), 'other') END AS color_base,
       CASE WHEN is_blank THEN NULL
            WHEN name LIKE '%MATT%' OR name LIKE '%WOLF%' THEN 'matte'
            WHEN name LIKE '%SATIN%' THEN 'satin'
            WHEN name LIKE '%BRUSH%' THEN 'brushed'
            ELSE 'shiny' END AS color_finish,
       coalesce(tokens[2] <> '', false)::INT AS is_multicolor
FROM tokenised

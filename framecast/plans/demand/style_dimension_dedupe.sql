SELECT style_code, entry_id, material, shape, frame_type,
       count(*) OVER same_code AS entry_count,
       count(DISTINCT to_json([material, shape, frame_type])) OVER same_code AS variant_count
FROM frame_styles
WINDOW same_code AS (PARTITION BY style_code)
QUALIFY entry_id = min(entry_id) OVER same_code

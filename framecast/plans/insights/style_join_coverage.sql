WITH demanded AS (
    SELECT style_code, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           (SELECT count(*) FROM frame_styles s WHERE s.style_code = l.style_code) AS entry_count
    FROM (SELECT DISTINCT * FROM demand_lines) l
    WHERE style_code IS NOT NULL
    GROUP BY style_code
)
SELECT *, CASE entry_count WHEN 0 THEN 'missing' WHEN 1 THEN 'single' ELSE 'repeated' END AS verdict,
       line_count * greatest(entry_count, 1) AS joined_rows
FROM demanded

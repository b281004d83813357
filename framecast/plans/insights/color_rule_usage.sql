-- uses: monthly_demand_build
WITH colors AS (
    SELECT color_text, count(*) AS panel_rows, regexp_replace(
        regexp_extract(upper(color_text), '^[^/-]*'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
    ) AS token
    FROM monthly_demand_build GROUP BY color_text
), matches AS (
    SELECT rule_no, panel_rows, rule_no = min(rule_no) OVER same_color AS decides,
           color_family <> arg_min(color_family, rule_no) OVER same_color AS loses
    FROM colors
    JOIN color_rules ON contains(token, keyword) AND NOT coalesce(contains(token, unless_text), false)
    WINDOW same_color AS (PARTITION BY color_text)
)
SELECT r.*, coalesce(sum(panel_rows) FILTER (decides), 0)::BIGINT AS decided_rows,
       coalesce(sum(panel_rows) FILTER (loses), 0)::BIGINT AS lost_rows
FROM color_rules r LEFT JOIN matches USING (rule_no)
GROUP BY ALL

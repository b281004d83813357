-- The size and colour of every style text in the inputs.
WITH texts AS (
    SELECT style_text FROM demand_lines
    UNION SELECT cells[6] FROM demand_report
    UNION SELECT style_text FROM issued_forecasts
), tokenised AS (
    SELECT style_text, string_split(coalesce(style_text, ''), '/')[2:] AS tokens,
           [regexp_replace(token, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR token IN tokens] AS trimmed
    FROM texts
), measured AS (
    SELECT *, list_position([regexp_full_match(t, '[0-9]+') FOR t IN trimmed] || [false], false) - 1 AS sizes,
           CASE WHEN sizes > 0 THEN tokens[sizes + 1:] WHEN len(tokens) = 1 THEN tokens ELSE tokens[2:] END
               AS colors
    FROM tokenised
)
SELECT style_text, CASE WHEN sizes > 0 THEN trimmed[sizes] ELSE '' END AS frame_size,
       regexp_replace(coalesce(array_to_string(colors, '/'), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
           AS color_text
FROM measured

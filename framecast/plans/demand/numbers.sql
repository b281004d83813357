-- uses: signal_fields
-- Every text in the inputs that is a number, with its value.
WITH texts AS (
    SELECT unnest(cells) AS number_text FROM demand_report
    UNION SELECT unnest(cells) FROM catalog_sheets
    UNION SELECT fields[2] FROM signal_fields
)
SELECT number_text, try_cast(trimmed AS DOUBLE) AS number
FROM (SELECT *, regexp_replace(number_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed FROM texts)
WHERE regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(try_cast(trimmed AS DOUBLE))

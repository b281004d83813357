-- uses: signal_fields
-- Every text in the inputs that names a day, with that day.
WITH texts AS (
    SELECT time_text AS date_text FROM category_trends
    UNION SELECT fields[1] FROM signal_fields
    UNION SELECT regexp_extract(unnest(cells), '([^\t-\r\x85\pZ]+)[\t-\r\x85\pZ]*$', 1) FROM catalog_sheets
)
SELECT date_text, try_strptime(date_text, ['%Y-%m-%d', '%m/%d/%Y', '%Y-%m'])::DATE AS named_day
FROM texts
WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND named_day IS NOT NULL

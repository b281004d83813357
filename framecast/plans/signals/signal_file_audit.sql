-- uses: signal_fields, dates, numbers
WITH files AS (
    SELECT file_name, any_value(fields) FILTER (line_no = 1) AS header,
           count(*) FILTER (line_no > 1) AS data_lines,
           count(*) FILTER (line_no > 1 AND named_day IS NULL) AS undated,
           count(*) FILTER (line_no > 1 AND named_day IS NOT NULL AND number IS NULL) AS valueless
    FROM signal_fields
    LEFT JOIN dates ON date_text = fields[1]
    LEFT JOIN numbers ON number_text = fields[2]
    GROUP BY file_name
)
SELECT file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
            WHEN header IS NULL THEN 'no_header'
            WHEN len(header) <> 2 THEN 'wrong_width'
            WHEN header[1] <> 'Time' THEN 'no_time_column'
            ELSE 'usable' END AS verdict,
       data_lines,
       CASE WHEN verdict = 'usable' THEN undated END AS bad_dates,
       CASE WHEN verdict = 'usable' THEN valueless END AS bad_values
FROM files

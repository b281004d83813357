-- uses: signal_file_audit
SELECT 'Trend_' || replace(header.fields[2], ' ', '_') AS signal_name, named_day AS signal_date,
       number AS interest, file_name
FROM signal_file_audit
JOIN signal_fields header USING (file_name)
JOIN signal_fields line USING (file_name)
JOIN dates ON date_text = line.fields[1]
LEFT JOIN numbers ON number_text = line.fields[2]
WHERE verdict = 'usable' AND header.line_no = 1 AND line.line_no > 1
QUALIFY row_number() OVER (PARTITION BY signal_name, signal_date ORDER BY file_name, line.line_no) = 1

-- The month columns of every demand sheet.
SELECT workbook_id, sheet_name, column_no::INT AS column_no, try_strptime(label, '%m/%Y')::DATE AS month_start
FROM (
    SELECT *, unnest(cells) AS label, generate_subscripts(cells, 1) AS column_no
    FROM demand_report
    WHERE sheet_name = 'Brand View' AND row_no = 2
)
WHERE column_no >= 8 AND regexp_full_match(label, '(0[1-9]|1[0-2])/[0-9]{4}')

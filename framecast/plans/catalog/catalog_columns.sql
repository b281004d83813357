-- Each sheet's column names with their leftmost position.
SELECT workbook_id, sheet_name, upper(regexp_replace(label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS column_name,
       min(column_no) AS column_no
FROM (SELECT *, unnest(cells) AS label, generate_subscripts(cells, 1) AS column_no FROM catalog_sheets)
WHERE row_no = 1 AND column_name <> ''
GROUP BY ALL

-- uses: catalog_cells, numbers
SELECT column_name, count(DISTINCT (workbook_id, sheet_name)) AS sheet_count,
       count(cell) AS filled_lines, count(number) AS number_lines,
       CASE WHEN count(DISTINCT (workbook_id, sheet_name)) < (SELECT count(*) FROM catalog_sheets WHERE row_no = 1)
                THEN 'not_shared'
            WHEN count(cell) = 0 THEN 'empty'
            ELSE 'kept' END AS verdict
FROM catalog_columns
LEFT JOIN catalog_cells USING (workbook_id, sheet_name, column_name)
LEFT JOIN numbers ON number_text = cell
GROUP BY column_name

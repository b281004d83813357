-- uses: catalog_lines, catalog_columns
-- Every product line's cell under each name of its sheet.
SELECT workbook_id, sheet_name, row_no, column_name, cells[column_no] AS cell
FROM catalog_lines JOIN catalog_columns USING (workbook_id, sheet_name)

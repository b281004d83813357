-- uses: report_verdicts, report_months, numbers
SELECT workbook_id, sheet_name, row_no, column_no,
       cells[1] AS collection_code, cells[2] AS brand_line, cells[3] AS material_no, cells[4] AS style_code,
       cells[5] AS grid_value, cells[6] AS style_text, cells[7] AS region_code,
       month_start, number AS demand
FROM report_verdicts
JOIN report_months USING (workbook_id, sheet_name)
LEFT JOIN numbers ON number_text = cells[column_no]
WHERE verdict IN ('kept', 'null_descriptor')

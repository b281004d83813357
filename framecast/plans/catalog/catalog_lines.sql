-- The non-empty rows below a header.
SELECT * FROM catalog_sheets
SEMI JOIN (FROM catalog_sheets WHERE row_no = 1) USING (workbook_id, sheet_name)
WHERE row_no > 1 AND list_count(cells) > 0

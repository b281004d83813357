-- Every report row with the first verdict that applies to it.
SELECT r.*, h.cells AS labels,
       CASE WHEN r.sheet_name <> 'Brand View' THEN 'other_sheet'
            WHEN r.row_no < 3 THEN 'heading'
            WHEN h.row_no IS NULL THEN 'no_header'
            WHEN upper(r.cells[1]) = 'COLLECTION' THEN 'repeated_header'
            WHEN r.cells[6] IS NULL THEN 'no_style'
            WHEN list_count(r.cells[1:7]) < 7 THEN 'null_descriptor'
            ELSE 'kept' END AS verdict
FROM demand_report r
LEFT JOIN (FROM demand_report WHERE row_no = 2) h USING (workbook_id, sheet_name)

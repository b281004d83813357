-- uses: report_verdicts, report_unpivot
SELECT workbook_id, verdict, count(DISTINCT (sheet_name, row_no)) AS row_count,
       count(*) FILTER (verdict = 'kept' AND cells[column_no] IS NOT NULL AND demand IS NULL) AS bad_cells
FROM report_verdicts
LEFT JOIN report_unpivot USING (workbook_id, sheet_name, row_no)
GROUP BY workbook_id, verdict

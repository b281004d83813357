-- uses: report_verdicts, report_unpivot, numbers
SELECT workbook_id, sheet_name, row_no, number AS stated_total, coalesce(sum(demand), 0) AS month_total,
       stated_total - month_total AS difference
FROM report_verdicts
LEFT JOIN report_unpivot USING (workbook_id, sheet_name, row_no)
LEFT JOIN numbers ON number_text = cells[7 + list_position(labels[8:], 'Overall Result')]
WHERE verdict = 'kept' AND list_contains(labels[8:], 'Overall Result')
GROUP BY workbook_id, sheet_name, row_no, number
HAVING number IS NULL OR abs(difference) > 0.000001

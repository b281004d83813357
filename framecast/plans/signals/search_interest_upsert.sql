SELECT term, month_start, interest, export_id
FROM search_interest
WHERE day(month_start) = 1
QUALIFY row_number() OVER (PARTITION BY term, month_start ORDER BY export_id DESC) = 1

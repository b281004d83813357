-- uses: search_interest_upsert
SELECT s.term, s.month_start, s.interest,
       100 * (n.interest / nullif(s.interest, 0) - 1) AS next_pct_change,
       100 * (s.interest / nullif(p.interest, 0) - 1) AS previous_pct_change
FROM search_interest_upsert s
LEFT JOIN search_interest_upsert n ON n.term = s.term AND n.month_start = s.month_start + INTERVAL 1 MONTH
LEFT JOIN search_interest_upsert p ON p.term = s.term AND p.month_start = s.month_start - INTERVAL 1 MONTH

-- uses: search_interest_upsert, booked_lines
SELECT term, lag_months, count(interest + total) AS pair_count,
       CASE WHEN pair_count >= 3 AND isfinite(corr(interest, total)) THEN corr(interest, total) END AS correlation
FROM (SELECT *, unnest([0, 3, 6]) AS lag_months FROM search_interest_upsert) s
LEFT JOIN (SELECT month_start, coalesce(sum(quantity), 0) AS total FROM booked_lines GROUP BY month_start) t
    ON t.month_start = s.month_start + to_months(lag_months)
GROUP BY term, lag_months

-- uses: search_interest_upsert
SELECT term, month_start, interest, (
    SELECT CASE WHEN count(e.interest) = 3 THEN round(avg(e.interest))::INT END
    FROM search_interest_upsert e
    WHERE e.term = s.term AND date_diff('month', e.month_start, s.month_start) BETWEEN 1 AND 3
) AS avg_3m
FROM search_interest_upsert s

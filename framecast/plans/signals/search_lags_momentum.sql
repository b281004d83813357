-- uses: search_interest_upsert
SELECT term, month_start, interest,
       coalesce(lag(interest, 3) OVER history, 0) AS lag3,
       coalesce(lag(interest, 6) OVER history, 0) AS lag6,
       coalesce((interest::DOUBLE - lag3) / (nullif(lag3, 0) + 1e-9), 0) AS momentum_3m,
       coalesce((interest::DOUBLE - lag6) / (nullif(lag6, 0) + 1e-9), 0) AS momentum_6m
FROM search_interest_upsert
WINDOW history AS (PARTITION BY term ORDER BY month_start)

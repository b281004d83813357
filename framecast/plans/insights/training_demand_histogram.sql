-- uses: training_rows
WITH shape AS (
    SELECT min(demand) AS lo, max(demand) AS hi, count(*) AS n,
           2 * (quantile_cont(demand, 0.75) - quantile_cont(demand, 0.25)) / cbrt(n) AS width,
           CASE WHEN lo = hi THEN 1
                ELSE ceil(greatest(least((hi - lo) / nullif(width, 0), 2 * sqrt(n)), log2(n) + 1))::INT END AS bins
    FROM training_rows
    HAVING count(*) > 0
), placed AS (
    SELECT (SELECT least(floor(bins * (demand - lo) / nullif(hi - lo, 0)) + 1, bins) FROM shape) AS place
    FROM training_rows
)
SELECT bin_no, lo + (bin_no - 1) * (hi - lo) / bins AS bin_low, lo + bin_no * (hi - lo) / bins AS bin_high,
       count(place) AS row_count
FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin_no FROM shape)
LEFT JOIN placed ON place = bin_no
GROUP BY ALL

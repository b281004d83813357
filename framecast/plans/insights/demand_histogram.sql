-- uses: panel_demand
WITH bins AS (
    SELECT lo, hi, unnest(range(1, CASE WHEN lo = hi THEN 2 ELSE 51 END))::INT AS bin_no
    FROM (SELECT min(demand) AS lo, max(demand) AS hi FROM panel_demand HAVING count(*) > 0)
), placed AS (
    SELECT CASE WHEN lo = hi THEN 1 WHEN demand = hi THEN 50 ELSE floor(50 * (demand - lo) / (hi - lo)) + 1 END
               AS bin_no, demand
    FROM (SELECT demand, min(demand) OVER () AS lo, max(demand) OVER () AS hi FROM panel_demand)
)
SELECT b.bin_no, lo + (b.bin_no - 1) * (hi - lo) / 50 AS bin_low, lo + b.bin_no * (hi - lo) / 50 AS bin_high,
       count(demand) AS row_count
FROM bins b
LEFT JOIN placed p ON p.bin_no = b.bin_no
GROUP BY ALL

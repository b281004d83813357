-- uses: training_rows
SELECT region_code, brand_name, sum(demand) AS total_demand,
       100 * sum(demand) / nullif(sum(sum(demand)) OVER (PARTITION BY region_code), 0) AS share_pct
FROM training_rows
WHERE brand_name IS NOT NULL
GROUP BY region_code, brand_name

-- uses: demand_enrichment
SELECT month_start, (row_number() OVER (ORDER BY month_start))::INT AS month_no, sum(demand) AS total_demand,
       trend_benefit_eyewear
FROM demand_enrichment
GROUP BY month_start, trend_benefit_eyewear

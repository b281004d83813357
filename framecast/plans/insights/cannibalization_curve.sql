-- uses: advanced_feature_build
SELECT region_code, sibling_density, count(*) AS row_count, count(DISTINCT lookalike_id) AS lookalike_count,
       avg(demand_4m) AS mean_demand_4m, avg(demand_4m) / nullif(max(region_mean), 0) AS relative_demand
FROM (SELECT *, avg(demand_4m) OVER (PARTITION BY region_code) AS region_mean FROM advanced_feature_build)
GROUP BY region_code, sibling_density

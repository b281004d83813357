-- uses: panel_demand
SELECT * EXCLUDE (series),
       CASE WHEN count(*) OVER next_four = 4 THEN sum(demand) OVER next_four END AS grid_demand_4m
FROM panel_demand
WINDOW next_four AS (
    PARTITION BY region_code, grid_value ORDER BY month_start, series ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING
)

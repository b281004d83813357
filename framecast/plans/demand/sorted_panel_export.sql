-- uses: panel_demand
SELECT row_number() OVER (ORDER BY region_code, grid_value, month_start, series) AS row_position,
       * EXCLUDE (series)
FROM panel_demand

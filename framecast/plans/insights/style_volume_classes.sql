-- uses: panel_demand
WITH styles AS (
    SELECT style_code, sum(demand) AS total_demand, greatest(total_demand, 0) AS volume
    FROM panel_demand GROUP BY style_code
), ranked AS (
    SELECT *, sum(volume) OVER (ORDER BY total_demand DESC, style_code) AS so_far,
           nullif(sum(volume) OVER (), 0) AS everything
    FROM styles
)
SELECT style_code, total_demand, 100 * so_far / everything AS cumulative_pct,
       CASE WHEN 100 * (so_far - volume) < 80 * everything THEN 'A'
            WHEN 100 * (so_far - volume) < 95 * everything THEN 'B' ELSE 'C' END AS volume_class
FROM ranked

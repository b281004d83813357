-- uses: training_rows
SELECT month_start, avg(demand) FILTER (segment = 'Optical') AS optical_mean_demand,
       avg(demand) FILTER (segment = 'Sun') AS sun_mean_demand, glasses, sunglasses
FROM training_rows
GROUP BY ALL

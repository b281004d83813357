-- uses: monthly_demand_build
SELECT segment, month(month_start)::INT AS month_of_year,
       (month_of_year BETWEEN 6 AND 8)::INT AS is_summer, (month_of_year >= 11)::INT AS is_holiday_season,
       (month_of_year = 1)::INT AS is_insurance_reset,
       count(*) AS row_count, avg(demand) AS mean_demand, avg(demand) / nullif(max(segment_mean), 0) AS seasonal_index
FROM (SELECT *, avg(demand) OVER (PARTITION BY segment) AS segment_mean FROM monthly_demand_build)
GROUP BY segment, month_of_year

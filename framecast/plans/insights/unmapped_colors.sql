-- uses: monthly_demand_build, color_classes
SELECT color_text, count(*) AS row_count, sum(demand) AS total_demand
FROM monthly_demand_build
JOIN color_classes c USING (color_text)
WHERE c.color_base IS NULL OR c.color_base = 'other'
GROUP BY color_text

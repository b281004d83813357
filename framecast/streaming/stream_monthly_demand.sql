-- uses: booked_lines
SELECT series.*, month_start, coalesce(sum(quantity), 0)::BIGINT AS demand, count(*) AS line_count
FROM booked_lines
GROUP BY ALL

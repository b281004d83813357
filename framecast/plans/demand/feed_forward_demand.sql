-- uses: booked_lines
WITH slots AS (
    SELECT series, unnest((SELECT list(DISTINCT month_start) FROM booked_lines)) AS month_start
    FROM (SELECT DISTINCT series FROM booked_lines)
), totals AS (
    SELECT series, s.month_start,
           coalesce(sum(quantity) FILTER (l.month_start = s.month_start), 0)::BIGINT AS demand,
           coalesce(sum(quantity) FILTER (date_diff('month', s.month_start, l.month_start) BETWEEN 1 AND 4), 0)
               AS ahead
    FROM slots s
    JOIN booked_lines l USING (series)
    GROUP BY series, s.month_start
)
SELECT series.*, month_start, demand,
       CASE WHEN month_start + INTERVAL 4 MONTH <= max(month_start) OVER () THEN ahead::BIGINT END AS demand_4m
FROM totals

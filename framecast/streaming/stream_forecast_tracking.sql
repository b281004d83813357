-- uses: booked_lines
WITH booked AS (
    SELECT forecast_id, count(*) AS lines, sum(quantity) AS units
    FROM issued_forecasts NATURAL JOIN (SELECT * RENAME (month_start AS demanded) FROM booked_lines)
    WHERE date_diff('month', month_start, demanded) BETWEEN 1 AND 4
    GROUP BY forecast_id
)
SELECT forecast_id, forecast_quantity, coalesce(lines, 0) AS line_count,
       coalesce(units, 0)::BIGINT AS booked_quantity, forecast_quantity - booked_quantity AS remaining_quantity
FROM issued_forecasts LEFT JOIN booked USING (forecast_id)

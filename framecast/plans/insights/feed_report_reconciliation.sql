-- uses: panel_demand, booked_lines
WITH figures AS (
    SELECT series, month_start, demand AS reported, 0 AS booked FROM panel_demand
    UNION ALL
    SELECT series, month_start, NULL, coalesce(quantity, 0) FROM booked_lines
), paired AS (
    SELECT series.region_code, month_start, coalesce(sum(reported), 0) AS in_report, sum(booked) AS in_feed,
           count(reported) = 0 AS unreported
    FROM figures GROUP BY series, month_start
)
SELECT month_start, region_code, sum(in_report) AS report_demand, sum(in_feed)::BIGINT AS feed_demand,
       sum(abs(in_feed - in_report)) AS absolute_gap,
       count(*) FILTER (abs(in_feed - in_report) > 0.000001) AS differing_series,
       count(*) FILTER (unreported) AS unreported_series
FROM paired
GROUP BY month_start, region_code

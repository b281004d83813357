-- Each line of the feed that has a valid month label, once.
SELECT DISTINCT *, try_strptime(month_label, '%m/%Y')::DATE AS month_start
FROM demand_lines
WHERE regexp_full_match(month_label, '(0[1-9]|1[0-2])/[0-9]{4}')

-- uses: training_rows
-- The training rows with their side of the split, their floored label and, for train rows, their fold.
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY month_start, series) AS row_id, count(*) OVER () AS all_rows
    FROM training_rows
)
SELECT *, CASE WHEN row_id <= 4 * all_rows // 5 THEN 'train' ELSE 'test' END AS split_name,
       greatest(demand_4m, 0) AS label_value,
       CASE WHEN split_name = 'train' THEN ((12 * year(month_start) + month(month_start)) % 5)::INT END AS fold_no
FROM ranked

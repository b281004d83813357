-- uses: split_rows
WITH categories AS (
    SELECT series, month_start, split_name, fold_no, label_value, coalesce(fold_no, 5) AS asking_fold,
           unnest(['lookalike', 'style']) AS feature, unnest([lookalike_id, style_text]) AS category
    FROM split_rows
), sources AS (
    SELECT feature, category, label_value, unnest([k FOR k IN range(6) IF k <> fold_no]) AS asking_fold
    FROM categories WHERE split_name = 'train'
), overall AS (
    SELECT feature, asking_fold, avg(label_value) AS overall_mean, var_pop(label_value) AS overall_variance
    FROM sources GROUP BY ALL
), own AS (
    SELECT feature, asking_fold, category, count(*) AS n, avg(label_value) AS mean,
           var_pop(label_value) AS variance
    FROM sources GROUP BY ALL
), coded AS (
    SELECT *, n * overall_variance / nullif(n * overall_variance + variance, 0) AS weight,
           coalesce(weight * mean + (1 - weight) * overall_mean, overall_mean, 0) AS code
    FROM categories
    LEFT JOIN overall USING (feature, asking_fold)
    LEFT JOIN own USING (feature, asking_fold, category)
)
SELECT series.*, month_start, split_name, fold_no,
       max(code) FILTER (feature = 'lookalike') AS lookalike_encoded,
       max(code) FILTER (feature = 'style') AS style_encoded
FROM coded
GROUP BY ALL

-- uses: chronological_split
SELECT * REPLACE (
    CASE WHEN split_name = 'train' AND date_diff(
        'month', month_start, (SELECT min(month_start) FROM chronological_split WHERE split_name = 'test')
    ) < 4 THEN 'embargo' ELSE split_name END AS split_name
)
FROM chronological_split

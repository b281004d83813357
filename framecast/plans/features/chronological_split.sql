-- uses: split_rows
SELECT series.*, month_start, demand_4m, split_name FROM split_rows

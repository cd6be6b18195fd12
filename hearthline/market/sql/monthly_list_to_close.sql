SELECT year_month,
    round_even(avg(round(list_to_close_ratio * 1e4)), 0) / 1e4 AS mean_list_to_close,
    round_even(median(list_to_close_ratio) * 1e4, 0) / 1e4 AS median_list_to_close,
    count(*) AS count
FROM valid_sales
GROUP BY year_month

SELECT year_month,
    round_even(median(days_on_market) * 1e2, 0) / 1e2 AS median_dom,
    round_even(avg(days_on_market * 1e2), 0) / 1e2 AS mean_dom,
    count(*) AS count
FROM valid_sales
GROUP BY year_month

SELECT year_month,
    round_even(median(close_price) * 1e2, 0) / 1e2 AS median_close_price,
    round_even(median(list_price) * 1e2, 0) / 1e2 AS median_list_price,
    round_even(median(price_per_sqft) * 1e2, 0) / 1e2 AS median_price_per_sqft,
    round_even(round(max(rate_30yr_fixed) * 1e4) / 1e2, 0) / 1e2 AS avg_rate_30yr,
    count(*) AS sales_count
FROM valid_sales
LEFT JOIN month_rates USING (year_month)
GROUP BY year_month

-- The monthly measures of trimmed sales.
SELECT year_month,
    round_even(median(close_price) * 1e4, 0) / 1e4 AS median_close_price,
    round_even(sum(round(close_price * 1e6)) / (count(*) * 1e2), 0) / 1e4 AS mean_close_price,
    round_even(median(list_price) * 1e4, 0) / 1e4 AS median_list_price,
    round_even(median(original_list_price) * 1e4, 0) / 1e4 AS median_original_list_price,
    round_even(median(days_on_market) * 1e4, 0) / 1e4 AS median_dom,
    round_even(avg(days_on_market * 1e4), 0) / 1e4 AS mean_dom,
    round_even(median(price_per_sqft) * 1e4, 0) / 1e4 AS median_price_per_sqft,
    round_even(avg(round(close_to_original_list_ratio * 1e4)), 0) / 1e4 AS mean_close_to_orig_list_ratio,
    round_even(median(close_to_original_list_ratio) * 1e4, 0) / 1e4 AS median_close_to_orig_list_ratio,
    max(rate_30yr_fixed) AS avg_rate_30yr_fixed,
    count(*) AS closed_sales_count
FROM trimmed_sales
LEFT JOIN month_rates USING (year_month)
GROUP BY year_month

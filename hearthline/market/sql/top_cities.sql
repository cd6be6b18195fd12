SELECT city,
    count(*) AS sales_count,
    round_even(median(close_price) * 1e2, 0) / 1e2 AS median_close_price,
    round_even(median(price_per_sqft) * 1e2, 0) / 1e2 AS median_price_per_sqft,
    round_even(median(days_on_market) * 1e2, 0) / 1e2 AS median_dom,
    round_even(sum(round(list_to_close_ratio * 1e4)) / (count(*) * 1e2), 0) / 1e2 AS avg_list_to_close
FROM valid_sales
WHERE city IS NOT NULL
GROUP BY city
ORDER BY sales_count DESC, city
LIMIT 100

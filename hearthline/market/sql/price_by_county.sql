SELECT county_or_parish,
    round_even(median(close_price) * 1e2, 0) / 1e2 AS median_close_price,
    round_even(median(price_per_sqft) * 1e2, 0) / 1e2 AS median_price_per_sqft,
    round_even(median(days_on_market) * 1e2, 0) / 1e2 AS median_dom,
    count(*) AS sales_count
FROM valid_sales
WHERE county_or_parish IS NOT NULL
GROUP BY county_or_parish

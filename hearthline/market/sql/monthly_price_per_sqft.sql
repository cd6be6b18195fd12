SELECT year_month,
    round_even(median(price_per_sqft) * 1e2, 0) / 1e2 AS median_price_per_sqft,
    round_even(avg(round(price_per_sqft * 1e2)), 0) / 1e2 AS mean_price_per_sqft,
    count(price_per_sqft) AS count
FROM valid_sales
GROUP BY year_month

SELECT postal_code, year_month, county_or_parish, city,
    count(*) AS homes_sold,
    round_even(median(close_price) * 1e2, 0) / 1e2 AS median_close_price,
    round_even(median(price_per_sqft) * 1e2, 0) / 1e2 AS median_price_per_sqft,
    round_even(median(days_on_market) * 1e2, 0) / 1e2 AS median_dom
FROM trimmed_sales
WHERE postal_code IS NOT NULL AND county_or_parish IS NOT NULL AND city IS NOT NULL
GROUP BY ALL

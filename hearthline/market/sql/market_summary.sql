SELECT count(*) AS sales_count,
    min(year_month) AS first_month,
    max(year_month) AS last_month,
    median(close_price) AS median_close_price,
    median(days_on_market) AS median_dom,
    median(price_per_sqft) AS median_price_per_sqft,
    avg(rate_30yr_fixed) AS avg_rate_30yr
FROM valid_sales
LEFT JOIN month_rates USING (year_month)

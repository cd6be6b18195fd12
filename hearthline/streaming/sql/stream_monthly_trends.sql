SELECT county_or_parish, year_month,
    count(*) AS sales_count,
    fsum(close_price) AS sales_volume,
    median(close_price) AS median_close_price,
    avg(days_on_market) AS mean_dom
FROM valid_sales
WHERE county_or_parish IS NOT NULL
GROUP BY ALL

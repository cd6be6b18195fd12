WITH first_level AS (
    SELECT *, if((year_month || county_or_parish || postal_code) IS NOT NULL
        AND count(DISTINCT listing_key) OVER (PARTITION BY year_month, county_or_parish, postal_code) >= 5, 1, NULL) AS one
    FROM trimmed_sales),
second_level AS (
    SELECT *, coalesce(one, if((year_month || county_or_parish) IS NOT NULL
        AND count(DISTINCT listing_key) OVER (PARTITION BY one, year_month, county_or_parish) >= 5, 2, NULL)) AS two
    FROM first_level),
third_level AS (
    SELECT *, coalesce(two, if(year_month IS NOT NULL
        AND count(DISTINCT listing_key) OVER (PARTITION BY two, year_month) >= 5, 3, NULL)) AS three
    FROM second_level),
last_level AS (
    SELECT *, coalesce(three, if(count(DISTINCT listing_key) OVER (PARTITION BY three) >= 5, 4, NULL)) AS cell_level
    FROM third_level)
SELECT cell_level,
    if(cell_level <= 3, year_month, NULL) AS year_month,
    if(cell_level <= 2, county_or_parish, NULL) AS county_or_parish,
    if(cell_level = 1, postal_code, NULL) AS postal_code,
    count(*) AS homes_sold,
    median(close_price) AS median_close_price,
    median(price_per_sqft) AS median_price_per_sqft,
    median(days_on_market) AS median_dom
FROM last_level
WHERE cell_level IS NOT NULL
GROUP BY 1, 2, 3, 4

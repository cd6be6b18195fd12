SELECT area_level, area, year_month,
    count(listing_key) FILTER (dataset = 'listings') AS new_listings,
    count(*) FILTER (dataset = 'sold') AS closed_sales,
    coalesce(fsum(close_price) FILTER (dataset = 'sold'), 0) AS sales_volume,
    median(close_price) FILTER (dataset = 'sold') AS median_close_price,
    median(days_on_market) FILTER (dataset = 'sold') AS median_dom,
    median(price_per_sqft) FILTER (dataset = 'sold') AS median_price_per_sqft,
    avg(close_to_original_list_ratio) FILTER (dataset = 'sold') AS mean_close_to_orig
FROM dashboard_records
UNPIVOT (area FOR area_level IN (county_or_parish, city, postal_code))
WHERE year_month IS NOT NULL
GROUP BY area_level, area, year_month

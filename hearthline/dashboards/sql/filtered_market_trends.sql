SELECT filter_id, year_month,
    count(*) FILTER (dataset = 'sold') AS closed_sales,
    count(listing_key) FILTER (dataset = 'listings') AS new_listings,
    median(close_price) FILTER (dataset = 'sold') AS median_close_price,
    avg(days_on_market) FILTER (dataset = 'sold') AS mean_dom,
    avg(close_to_original_list_ratio) FILTER (dataset = 'sold') AS mean_close_to_orig
FROM filtered_records
GROUP BY filter_id, year_month

SELECT dataset, column_name,
    count(amount) AS value_count,
    min(amount) AS min_value,
    quantile_cont(amount, 0.25) AS p25,
    median(amount) AS median_value,
    avg(amount) AS mean_value,
    quantile_cont(amount, 0.75) AS p75,
    max(amount) AS max_value
FROM residential_records
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
    close_price, list_price, original_list_price, living_area, days_on_market,
    lot_size_acres, bedrooms_total, bathrooms_total_integer, year_built))
WHERE dataset = 'sold' OR column_name <> 'close_price'
GROUP BY ALL

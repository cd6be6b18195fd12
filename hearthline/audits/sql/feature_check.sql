SELECT feature, count(amount) AS value_count, median(amount) AS median_value, avg(amount) AS mean_value
FROM valid_sales
UNPIVOT INCLUDE NULLS (amount FOR feature IN (
    price_per_sqft, list_to_close_ratio, close_to_original_list_ratio, price_reduction, price_reduction_pct,
    listing_to_contract_days, contract_to_close_days))
GROUP BY feature

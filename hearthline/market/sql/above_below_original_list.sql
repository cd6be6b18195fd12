SELECT year_month, property_sub_type,
    count(*) AS sales_count,
    count(*) FILTER (close_price > original_list_price) AS above_count,
    count(*) FILTER (close_price = original_list_price) AS at_count,
    count(*) FILTER (close_price < original_list_price) AS below_count,
    count(*) FILTER (list_price < original_list_price) AS reduced_count,
    above_count / sales_count AS above_share,
    median(close_price - original_list_price) AS median_gap
FROM valid_sales
WHERE original_list_price IS NOT NULL AND property_sub_type IS NOT NULL
GROUP BY year_month, property_sub_type

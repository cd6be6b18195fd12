SELECT row_id,
    bool_or(is_outlier AND field_name = 'close_price') AS close_price_outlier_flag,
    bool_or(is_outlier AND field_name = 'living_area') AS living_area_outlier_flag,
    bool_or(is_outlier AND field_name = 'days_on_market') AS days_on_market_outlier_flag,
    bool_or(is_outlier AND field_name = 'price_per_sqft') AS price_per_sqft_outlier_flag,
    bool_or(is_outlier AND field_name = 'list_to_close_ratio') AS list_to_close_ratio_outlier_flag,
    bool_or(is_outlier) AS any_outlier_flag
FROM fenced_values
GROUP BY row_id

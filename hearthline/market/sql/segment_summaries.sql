SELECT segment, segment_value,
    count(*) AS sales_count,
    round_even(median(close_price) * 1e2, 0) / 1e2 AS median_close_price,
    round_even(median(days_on_market) * 1e2, 0) / 1e2 AS median_dom,
    round_even(median(price_per_sqft) * 1e2, 0) / 1e2 AS median_price_per_sqft,
    round_even(median(close_to_original_list_ratio) * 1e2, 0) / 1e2 AS median_close_to_orig,
    round_even(median(list_to_close_ratio) * 1e2, 0) / 1e2 AS median_list_to_close
FROM valid_sales
UNPIVOT (segment_value FOR segment IN (
    county_or_parish, property_sub_type, list_office_name, mls_area_major, buyer_office_name))
GROUP BY segment, segment_value
QUALIFY segment IN ('county_or_parish', 'property_sub_type')
    OR row_number() OVER (PARTITION BY segment ORDER BY sales_count DESC, segment_value) <= 50

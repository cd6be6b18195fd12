SELECT row_id, field_name, county_or_parish, property_sub_type, field_value,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT *, quantile_cont(field_value, 0.25) OVER peers AS q1, quantile_cont(field_value, 0.75) OVER peers AS q3
    FROM valid_sales
    UNPIVOT (field_value FOR field_name IN (
        close_price, living_area, days_on_market, price_per_sqft, close_to_original_list_ratio))
    WHERE county_or_parish IS NOT NULL AND property_sub_type IS NOT NULL
    WINDOW peers AS (PARTITION BY county_or_parish, property_sub_type, field_name))
WHERE field_value < lower_fence OR field_value > upper_fence

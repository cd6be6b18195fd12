-- Every value of the five outlier fields next to its field's quartiles and fences.
SELECT *,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence,
    coalesce(field_value < lower_fence OR field_value > upper_fence, false) AS is_outlier
FROM (
    SELECT row_id, field_name, field_value,
        quantile_cont(field_value, 0.25) OVER (PARTITION BY field_name) AS q1,
        quantile_cont(field_value, 0.75) OVER (PARTITION BY field_name) AS q3
    FROM valid_sales
    UNPIVOT INCLUDE NULLS (
        field_value FOR field_name IN (close_price, living_area, days_on_market, price_per_sqft, list_to_close_ratio)))

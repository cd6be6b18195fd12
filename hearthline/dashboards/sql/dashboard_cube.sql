SELECT (15 - grouping(county_or_parish, city, postal_code, property_sub_type))::INT AS slice_mask,
    year_month, county_or_parish, city, postal_code, property_sub_type,
    count(*) AS closed_sales,
    median(close_price) AS median_close_price,
    avg(days_on_market) AS mean_dom,
    avg(close_to_original_list_ratio) AS mean_close_to_orig
FROM trimmed_sales
GROUP BY year_month, CUBE (county_or_parish, city, postal_code, property_sub_type)
HAVING list_count([county_or_parish, city, postal_code, property_sub_type]) = bit_count(slice_mask)

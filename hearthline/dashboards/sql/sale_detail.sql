SELECT row_id, year_month, close_date::DATE AS close_date, close_price, list_price, original_list_price,
    living_area, days_on_market, price_per_sqft, close_to_original_list_ratio,
    list_agent_full_name, list_agent_email, list_office_name,
    city, county_or_parish, postal_code, property_sub_type, bedrooms_total, bathrooms_total_integer,
    district_id, district_name
FROM trimmed_sales
LEFT JOIN district_points USING (longitude, latitude)

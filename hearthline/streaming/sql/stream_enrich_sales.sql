SELECT row_id, district_id, district_name, year_month, rate_30yr_fixed, close_price
FROM valid_sales
LEFT JOIN month_rates USING (year_month)
LEFT JOIN district_points USING (longitude, latitude)

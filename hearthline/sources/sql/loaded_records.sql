-- Sales and listings together, with null for NaN.
SELECT * REPLACE (
    if(isnan(close_price), NULL, close_price) AS close_price,
    if(isnan(list_price), NULL, list_price) AS list_price,
    if(isnan(original_list_price), NULL, original_list_price) AS original_list_price,
    if(isnan(living_area), NULL, living_area) AS living_area,
    if(isnan(lot_size_acres), NULL, lot_size_acres) AS lot_size_acres,
    if(isnan(year_built), NULL, year_built) AS year_built,
    if(isnan(days_on_market), NULL, days_on_market) AS days_on_market,
    if(isnan(bedrooms_total), NULL, bedrooms_total) AS bedrooms_total,
    if(isnan(bathrooms_total_integer), NULL, bathrooms_total_integer) AS bathrooms_total_integer,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(tax_year), NULL, tax_year) AS tax_year)
FROM (SELECT 'sold' AS dataset, * FROM sold UNION ALL SELECT 'listings', * FROM listings)

SELECT list_office_name, count(*) AS units_sold, fsum(close_price) AS sales_volume
FROM (
    SELECT * FROM loaded_records
    WHERE dataset = 'sold' AND listing_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_key))
WHERE property_type = 'Residential' AND close_price > 0 AND list_office_name IS NOT NULL
GROUP BY list_office_name

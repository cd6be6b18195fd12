WITH usable AS (
    SELECT dataset, row_id, listing_key, property_sub_type, latitude, longitude, event_time::DATE AS event_day,
        if(dataset = 'sold', close_price, list_price) / living_area AS unit_price,
        floor(latitude * 100) AS lane
    FROM valid_records
    WHERE living_area IS NOT NULL AND property_sub_type IS NOT NULL AND event_time IS NOT NULL
        AND latitude BETWEEN 32.5 AND 42 AND longitude BETWEEN -124.5 AND -114.1),
comparables AS (
    SELECT home.row_id, sale.row_id AS sale_row_id, sale.unit_price AS sale_unit_price,
        2 * 6371000 * asin(sqrt(sin(radians(sale.latitude - home.latitude) / 2) ^ 2
            + cos(radians(home.latitude)) * cos(radians(sale.latitude))
                * sin(radians(sale.longitude - home.longitude) / 2) ^ 2)) AS distance
    FROM (SELECT *, lane + unnest([-1, 0, 1]) AS near_lane FROM usable WHERE dataset = 'listings') AS home
    JOIN usable AS sale
        ON sale.dataset = 'sold' AND sale.lane = home.near_lane AND sale.property_sub_type = home.property_sub_type
    WHERE home.event_day - sale.event_day BETWEEN 1 AND 180
        AND (home.listing_key = sale.listing_key) IS NOT TRUE
        AND distance <= 1000
    QUALIFY row_number() OVER (PARTITION BY home.row_id ORDER BY distance, sale.row_id) <= 5)
SELECT row_id,
    count(sale_row_id)::INT AS comparable_count,
    first(sale_row_id ORDER BY distance, sale_row_id) AS nearest_sale_row_id,
    median(sale_unit_price) AS comparable_price_per_sqft,
    unit_price / median(sale_unit_price) AS asking_ratio
FROM usable
LEFT JOIN comparables USING (row_id)
WHERE dataset = 'listings'
GROUP BY row_id, unit_price

SELECT filter_id, postal_code, count(*) AS homes_sold, median(close_price) AS median_close_price
FROM filtered_records
WHERE dataset = 'sold' AND postal_code IS NOT NULL
GROUP BY ALL

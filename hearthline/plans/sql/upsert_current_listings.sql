SELECT listing_key, row_id, source_file,
    arg_min(source_file, row_id) OVER same_key AS first_source_file,
    count(*) OVER same_key AS deliveries,
    listing_status, list_price, days_on_market
FROM loaded_records
WHERE dataset = 'listings' AND listing_key IS NOT NULL
WINDOW same_key AS (PARTITION BY listing_key)
QUALIFY row_id = max(row_id) OVER same_key

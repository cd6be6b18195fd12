SELECT listing.row_id AS listing_row_id, sale.row_id AS sale_row_id, listing_key,
    (sale.close_date::DATE - listing.listing_contract_date::DATE)::INT AS days_to_close,
    sale.close_price - listing.list_price AS price_move
FROM residential_records AS listing
JOIN residential_records AS sale USING (listing_key)
WHERE listing.dataset = 'listings' AND sale.dataset = 'sold' AND days_to_close BETWEEN 0 AND 365

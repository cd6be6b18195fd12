SELECT dataset, row_id,
    latitude IS NULL OR longitude IS NULL AS missing_coords_flag,
    (latitude = 0 OR longitude = 0) IS TRUE AS zero_coords_flag,
    (longitude > 0) IS TRUE AS positive_longitude_flag,
    (latitude <> 0 AND longitude < 0
        AND (latitude NOT BETWEEN 32.5 AND 42 OR longitude NOT BETWEEN -124.5 AND -114.1)) IS TRUE AS out_of_state_flag,
    (bedrooms_total < 0) IS TRUE AS negative_bedrooms_flag,
    (bathrooms_total_integer < 0) IS TRUE AS negative_bathrooms_flag,
    if(dataset = 'sold', (listing_contract_date > close_date) IS TRUE, NULL) AS listing_after_close_flag,
    if(dataset = 'sold', (purchase_contract_date > close_date) IS TRUE, NULL) AS purchase_after_close_flag,
    listing_after_close_flag OR purchase_after_close_flag AS negative_timeline_flag
FROM valid_records

SELECT dataset, row_id,
    year(closed)::INT AS close_year,
    month(closed)::INT AS close_month,
    quarter(closed)::INT AS close_quarter,
    year(listing_contract_date)::INT AS list_year,
    month(listing_contract_date)::INT AS list_month,
    price_per_sqft,
    if(dataset = 'sold', list_to_close_ratio, NULL) AS list_to_close_ratio,
    price_reduction, price_reduction_pct, dom_bucket
FROM (SELECT *, if(dataset = 'sold', close_date, NULL) AS closed FROM valid_records)

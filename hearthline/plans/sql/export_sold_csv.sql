SELECT row_id, year_month,
    strftime(close_date, '%Y-%m-%d') AS close_date,
    strftime(listing_contract_date, '%Y-%m-%d') AS listing_contract_date,
    close_price, living_area,
    nullif(postal_code, '') AS postal_code,
    nullif(city, '') AS city,
    nullif(list_office_name, '') AS list_office_name,
    nullif(public_remarks, '') AS public_remarks
FROM valid_sales

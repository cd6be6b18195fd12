SELECT dataset, file_name AS source_file, record_no,
    field['ListingKey'] AS listing_key,
    field['ClosePrice'] AS close_price,
    field['ListPrice'] AS list_price,
    field['BathroomsTotalInteger'] AS bathrooms_total_integer,
    field['ListingContractDate'] AS listing_contract_date,
    field['PurchaseContractDate'] AS purchase_contract_date,
    field['CloseDate'] AS close_date,
    field['City'] AS city,
    field['PostalCode'] AS postal_code,
    field['ListOfficeName'] AS list_office_name,
    field['PublicRemarks'] AS public_remarks
FROM extract_records
WHERE field['PropertyType'] = 'Residential'

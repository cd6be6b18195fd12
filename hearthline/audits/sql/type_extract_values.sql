SELECT dataset, file_name, line_no,
    field['ListingKey'] AS listing_key,
    field['PostalCode'] AS postal_code,
    number['ClosePrice'] AS close_price,
    number['ListPrice'] AS list_price,
    number['OriginalListPrice'] AS original_list_price,
    number['LivingArea'] AS living_area,
    number['DaysOnMarket'] AS days_on_market,
    number['Latitude'] AS latitude,
    number['Longitude'] AS longitude,
    moment['ListingContractDate'] AS listing_contract_date,
    moment['PurchaseContractDate'] AS purchase_contract_date,
    moment['CloseDate'] AS close_date,
    moment['ContractStatusChangeDate'] AS contract_status_change_date,
    (len([name FOR name IN
            ['ClosePrice', 'ListPrice', 'OriginalListPrice', 'LivingArea', 'DaysOnMarket', 'Latitude', 'Longitude']
            IF field[name] IS NOT NULL AND number[name] IS NULL])
        + len([name FOR name IN ['ListingContractDate', 'PurchaseContractDate', 'CloseDate', 'ContractStatusChangeDate']
            IF field[name] IS NOT NULL AND moment[name] IS NULL]))::INT AS bad_values
FROM typed_extracts

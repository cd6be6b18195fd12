SELECT dataset,
    (lines_before + line_no)::BIGINT AS row_id,
    file_name AS source_file,
    field['ListingKey']::BIGINT AS listing_key,
    field['PropertyType'] AS property_type,
    field['PropertySubType'] AS property_sub_type,
    field['ListingStatus'] AS listing_status,
    number['ClosePrice'] AS close_price,
    number['ListPrice'] AS list_price,
    number['OriginalListPrice'] AS original_list_price,
    number['LivingArea'] AS living_area,
    number['LotSizeAcres'] AS lot_size_acres,
    number['YearBuilt'] AS year_built,
    number['DaysOnMarket'] AS days_on_market,
    number['BedroomsTotal'] AS bedrooms_total,
    number['BathroomsTotalInteger'] AS bathrooms_total_integer,
    field['ListingContractDate'] AS listing_contract_date,
    field['PurchaseContractDate'] AS purchase_contract_date,
    field['CloseDate'] AS close_date,
    field['ContractStatusChangeDate'] AS contract_status_change_date,
    number['Latitude'] AS latitude,
    number['Longitude'] AS longitude,
    field['CountyOrParish'] AS county_or_parish,
    field['City'] AS city,
    field['PostalCode'] AS postal_code,
    field['MLSAreaMajor'] AS mls_area_major,
    field['ListOfficeName'] AS list_office_name,
    field['BuyerOfficeName'] AS buyer_office_name,
    field['ListAgentFullName'] AS list_agent_full_name,
    field['ListAgentEmail'] AS list_agent_email,
    field['PublicRemarks'] AS public_remarks,
    field['BuilderName'] AS builder_name,
    field['WaterfrontYN'] AS waterfront_yn,
    number['TaxYear'] AS tax_year
FROM typed_extracts
JOIN (
    SELECT file_name, sum(max(line_no)) OVER (PARTITION BY dataset ORDER BY file_name) - max(line_no) AS lines_before
    FROM extract_records GROUP BY dataset, file_name) USING (file_name)

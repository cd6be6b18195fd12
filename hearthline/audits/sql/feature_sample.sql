SELECT row_id, source_file, listing_contract_date, purchase_contract_date, close_date, year_month AS yr_mo,
    close_to_original_list_ratio, listing_to_contract_days, contract_to_close_days
FROM valid_sales
WHERE listing_to_contract_days IS NOT NULL
ORDER BY row_id
LIMIT 5

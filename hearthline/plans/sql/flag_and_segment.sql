SELECT flags.*, year_month AS yr_mo, close_to_original_list_ratio, listing_to_contract_days, contract_to_close_days
FROM quality_flags AS flags
LEFT JOIN valid_sales USING (dataset, row_id)

SELECT dataset, row_id, listing_key, year_month, rate_30yr_fixed
FROM residential_records
LEFT JOIN month_rates USING (year_month)

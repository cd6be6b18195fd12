-- Residential records, valid or not, with the number of the first validity rule that each fails.
SELECT *,
    CASE
        WHEN dataset = 'sold' AND (close_price > 0) IS NOT TRUE THEN 1
        WHEN (list_price > 0) IS NOT TRUE THEN 2
        WHEN original_list_price <= 0 THEN 3
        WHEN living_area <= 0 OR living_area > 20000 THEN 4
        WHEN (days_on_market >= 0) IS NOT TRUE THEN 5
    END AS failed_rule
FROM typed_records
WHERE property_type = 'Residential'

-- Valid residential records with their features.
SELECT *,
    round_even(if(dataset = 'sold', close_price, list_price) / living_area * 1e2, 0) / 1e2 AS price_per_sqft,
    round_even(close_price / list_price * 1e4, 0) / 1e4 AS list_to_close_ratio,
    round_even(close_price / original_list_price * 1e4, 0) / 1e4 AS close_to_original_list_ratio,
    round_even((original_list_price - list_price) * 1e2, 0) / 1e2 + 0 AS price_reduction,
    round_even(price_reduction / original_list_price * 100 * 1e2, 0) / 1e2 + 0 AS price_reduction_pct,
    floor((epoch(purchase_contract_date) - epoch(listing_contract_date)) / 86400)::INT AS listing_to_contract_days,
    floor((epoch(close_date) - epoch(purchase_contract_date)) / 86400)::INT AS contract_to_close_days,
    CASE
        WHEN days_on_market > 90 THEN '90+ days'
        WHEN days_on_market > 30 THEN '31-90 days'
        WHEN days_on_market > 7 THEN '8-30 days'
        WHEN days_on_market > 0 THEN '0-7 days'
    END AS dom_bucket
FROM residential_records
WHERE failed_rule IS NULL

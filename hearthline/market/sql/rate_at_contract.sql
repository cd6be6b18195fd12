SELECT row_id,
    offer.observation_date AS contract_week, offer.rate AS contract_rate,
    closing.observation_date AS close_week, closing.rate AS close_rate
FROM residential_records
ASOF LEFT JOIN usable_weeks AS offer ON purchase_contract_date::DATE >= offer.observation_date
ASOF LEFT JOIN usable_weeks AS closing ON close_date::DATE >= closing.observation_date
WHERE dataset = 'sold'

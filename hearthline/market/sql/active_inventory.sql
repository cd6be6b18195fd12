WITH homes AS (
    SELECT * FROM typed_records
    WHERE listing_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dataset, listing_key)
        AND property_type = 'Residential' AND county_or_parish IS NOT NULL),
active_days AS (
    SELECT county_or_parish, listing_key,
        listing_contract_date::DATE + unnest(range(floor(days_on_market)::INT + 1))::INT AS active_on
    FROM homes
    WHERE dataset = 'listings' AND listing_contract_date IS NOT NULL AND days_on_market BETWEEN 0 AND 3650),
stock AS (
    SELECT county_or_parish, strftime(active_on, '%Y-%m') AS year_month,
        count(DISTINCT listing_key) AS active_listings,
        count(*) FILTER (active_on = last_day(active_on)) AS month_end_listings
    FROM active_days
    GROUP BY ALL)
SELECT stock.*,
    coalesce(sales, 0) AS sales_count,
    sales_count / active_listings AS absorption_rate,
    month_end_listings / sales AS months_of_supply
FROM stock
LEFT JOIN (SELECT county_or_parish, year_month, count(*) AS sales FROM homes WHERE dataset = 'sold' GROUP BY ALL)
    USING (county_or_parish, year_month)

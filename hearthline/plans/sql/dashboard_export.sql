-- A one-element list makes the unknown month count as a distinct value.
WITH leaders AS (
    SELECT kind, count(*) AS units FROM party_sales
    GROUP BY kind, party_name, email
    QUALIFY row_number() OVER (
        PARTITION BY kind ORDER BY round_even(fsum(close_price) * 1e2, 0) DESC, party_name, email) <= 100)
SELECT 'monthly_trends' AS table_name, count(DISTINCT [year_month]) AS row_count, count(*) AS counted_records
FROM trimmed_sales
UNION ALL
SELECT 'monthly_new_listings', count(DISTINCT [year_month]), count(listing_key) FROM valid_listings
UNION ALL
SELECT 'combined_trends', count(DISTINCT [year_month]), count(*) FILTER (dataset = 'sold') FROM dashboard_records
UNION ALL
SELECT 'top_agents', count(*), coalesce(sum(units), 0)::BIGINT FROM leaders WHERE kind = 'agent'
UNION ALL
SELECT 'top_offices', count(*), coalesce(sum(units), 0)::BIGINT FROM leaders WHERE kind = 'office'
UNION ALL
SELECT unnest(['zip_prices', 'zip_sales']), count(DISTINCT [postal_code, year_month, county_or_parish, city]), count(*)
FROM trimmed_sales WHERE postal_code IS NOT NULL AND county_or_parish IS NOT NULL AND city IS NOT NULL
UNION ALL
SELECT unnest(['agent_detail', 'office_detail']), count(*), count(*)
FROM trimmed_sales LEFT JOIN district_points USING (longitude, latitude)

-- A one-element list makes the unknown month count as a distinct value.
SELECT unnest(['monthly_price_vs_rate', 'monthly_dom', 'monthly_list_to_close']) AS table_name,
    count(DISTINCT [year_month]) AS row_count, count(*) AS counted_sales
FROM valid_sales
UNION ALL
SELECT 'monthly_price_per_sqft', count(DISTINCT [year_month]), count(price_per_sqft) FROM valid_sales
UNION ALL
SELECT unnest(['monthly_inventory', 'monthly_absorption']),
    count(DISTINCT [year_month]), count(*) FILTER (dataset = 'sold')
FROM valid_records
UNION ALL
SELECT 'price_by_county', count(DISTINCT county_or_parish), count(county_or_parish) FROM valid_sales
UNION ALL
SELECT 'price_by_district', count(DISTINCT district_name), count(district_name)
FROM valid_sales JOIN district_points USING (longitude, latitude)
UNION ALL
SELECT 'dom_by_county', count(DISTINCT [county_or_parish, dom_bucket]), count(*)
FROM valid_sales WHERE county_or_parish IS NOT NULL AND dom_bucket IS NOT NULL
UNION ALL
SELECT 'top_cities', count(*), coalesce(sum(sales), 0)::BIGINT
FROM (SELECT count(*) AS sales FROM valid_sales WHERE city IS NOT NULL GROUP BY city ORDER BY sales DESC LIMIT 100)

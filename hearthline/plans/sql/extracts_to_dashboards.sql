-- A record counts once for every district that it is in, and at least once.
WITH valid AS (
    SELECT dataset, file_name, line_no, field['ListingKey'] AS listing_key,
        strftime(moment[if(dataset = 'sold', 'CloseDate', 'ListingContractDate')], '%Y-%m') AS year_month,
        number['ClosePrice'] AS price, number['LivingArea'] AS area, number['DaysOnMarket'] AS dom,
        number['Longitude'] AS x, number['Latitude'] AS y,
        round_even(price / area * 1e2, 0) / 1e2 AS unit_price,
        round_even(price / number['ListPrice'] * 1e4, 0) / 1e4 AS to_list,
        round_even(price / number['OriginalListPrice'] * 1e4, 0) / 1e4 AS to_original
    FROM typed_extracts
    WHERE field['PropertyType'] = 'Residential' AND (dataset = 'listings' OR price > 0) AND number['ListPrice'] > 0
        AND coalesce(number['OriginalListPrice'] > 0, true) AND coalesce(area > 0 AND area <= 20000, true)
        AND dom >= 0),
edges AS (
    SELECT district_id, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2,
        unnest(generate_series(floor(least(x1, x2) * 500)::BIGINT, floor(greatest(x1, x2) * 500)::BIGINT)) AS lane
    FROM (
        SELECT district_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (
            SELECT district_id, unnest(flatten(boundary)) AS ring
            FROM school_districts WHERE district_type = 'Unified'))),
memberships AS (
    SELECT file_name, line_no
    FROM (
        SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS turn
        FROM valid JOIN edges ON lane = floor(x * 500) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
    GROUP BY file_name, line_no, district_id
    HAVING count(*) FILTER ((x1 > x) <> (x2 > x) AND turn * sign(x2 - x1) < 0) % 2 = 1
        AND NOT bool_or(turn = 0 AND y BETWEEN least(y1, y2) AND greatest(y1, y2))),
placed AS (SELECT * FROM valid LEFT JOIN memberships USING (file_name, line_no)),
outliers AS (
    SELECT file_name, line_no
    FROM (
        SELECT *, quantile_cont(amount, [0.25, 0.75]) OVER (PARTITION BY measure) AS q
        FROM placed UNPIVOT (amount FOR measure IN (price, area, dom, unit_price, to_list))
        WHERE dataset = 'sold')
    WHERE amount < q[1] - 1.5 * (q[2] - q[1]) OR amount > q[2] + 1.5 * (q[2] - q[1]))
SELECT year_month,
    round_even(median(price) FILTER (is_sale) * 1e4, 0) / 1e4 AS median_close_price,
    round_even(avg(dom * 1e4) FILTER (is_sale), 0) / 1e4 AS mean_dom,
    round_even(median(unit_price) FILTER (is_sale) * 1e4, 0) / 1e4 AS median_price_per_sqft,
    round_even(median(to_original) FILTER (is_sale) * 1e4, 0) / 1e4 AS median_close_to_orig_list_ratio,
    max(rate_30yr_fixed) FILTER (is_sale) AS avg_rate_30yr_fixed,
    count(*) FILTER (is_sale) AS closed_sales_count,
    count(listing_key) FILTER (NOT is_sale) AS new_listings_count,
    round_even(closed_sales_count / nullif(new_listings_count, 0) * 1e4, 0) / 1e4 AS absorption_rate
FROM (SELECT *, dataset = 'sold' AS is_sale FROM placed ANTI JOIN outliers USING (file_name, line_no))
LEFT JOIN month_rates USING (year_month)
GROUP BY year_month

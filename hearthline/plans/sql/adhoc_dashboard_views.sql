WITH valid AS (
    SELECT dataset = 'sold' AS is_sale, file_name, line_no, field,
        strftime(moment[if(is_sale, 'CloseDate', 'ListingContractDate')], '%Y-%m') AS year_month,
        number['ClosePrice'] AS price, number['LivingArea'] AS area, number['DaysOnMarket'] AS dom,
        round_even(price / area * 1e2, 0) / 1e2 AS unit_price,
        round_even(price / number['ListPrice'] * 1e4, 0) / 1e4 AS to_list,
        round_even(price / number['OriginalListPrice'] * 1e4, 0) / 1e4 AS to_original
    FROM typed_extracts
    WHERE field['PropertyType'] = 'Residential' AND (NOT is_sale OR price > 0) AND number['ListPrice'] > 0
        AND coalesce(number['OriginalListPrice'] > 0, true) AND coalesce(area > 0 AND area <= 20000, true)
        AND dom >= 0),
outliers AS (
    SELECT file_name, line_no
    FROM (
        SELECT *, quantile_cont(amount, [0.25, 0.75]) OVER (PARTITION BY measure) AS q
        FROM valid UNPIVOT (amount FOR measure IN (price, area, dom, unit_price, to_list))
        WHERE is_sale)
    WHERE amount < q[1] - 1.5 * (q[2] - q[1]) OR amount > q[2] + 1.5 * (q[2] - q[1])),
members AS (
    SELECT *, unnest(['months', 'postal_codes', 'agents', 'offices']) AS kind,
        unnest([year_month, field['PostalCode'], field['ListAgentFullName'], field['ListOfficeName']]) AS label,
        unnest([NULL, NULL, field['ListAgentEmail'], NULL]) AS email
    FROM valid ANTI JOIN outliers USING (file_name, line_no)
    WHERE year_month LIKE '2025-%' AND field['PropertySubType'] IN ('SingleFamilyResidence', 'Condominium')),
totals AS (
    SELECT kind, label, email,
        if(kind = 'months', count(field['ListingKey']) FILTER (NOT is_sale), NULL) AS new_listings,
        count(*) FILTER (is_sale) AS closed_sales,
        round_even(coalesce(fsum(price) FILTER (is_sale), 0) * 1e2, 0) / 1e2 AS sales_volume,
        median(price) FILTER (is_sale) AS median_close_price,
        avg(dom) FILTER (is_sale) AS mean_dom,
        avg(to_original) FILTER (is_sale) AS mean_close_to_orig
    FROM members
    WHERE kind = 'months' OR is_sale AND label IS NOT NULL AND (kind <> 'agents' OR email IS NOT NULL)
    GROUP BY kind, label, email)
SELECT kind AS view_name, label, email, NULL::INT AS rank_no, * EXCLUDE (kind, label, email)
FROM totals
WHERE kind IN ('months', 'postal_codes')
UNION ALL
SELECT kind || '_by_' || ranking, label, email,
    (row_number() OVER (PARTITION BY kind, ranking
        ORDER BY if(ranking = 'units', closed_sales, sales_volume) DESC, label, email))::INT AS rank_no,
    * EXCLUDE (kind, label, email, ranking)
FROM (SELECT *, unnest(['volume', 'units']) AS ranking FROM totals WHERE kind IN ('agents', 'offices'))
QUALIFY rank_no <= 100

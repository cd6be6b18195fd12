WITH chosen AS (
    SELECT county_or_parish FROM trimmed_sales WHERE county_or_parish IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
periods AS (
    SELECT county_or_parish, period,
        median(close_price) FILTER (is_sale) AS "overview median_close_price",
        median(days_on_market) FILTER (is_sale) AS "overview median_dom",
        median(price_per_sqft) FILTER (is_sale) AS "pricing median_price_per_sqft",
        avg(close_to_original_list_ratio) FILTER (is_sale) AS "pricing mean_close_to_orig",
        (count(listing_key) FILTER (NOT is_sale))::DOUBLE AS "activity new_listings",
        (count(*) FILTER (is_sale))::DOUBLE AS "activity closed_sales",
        coalesce(fsum(close_price) FILTER (is_sale), 0) AS "activity sales_volume"
    FROM (SELECT *, dataset = 'sold' AS is_sale, unnest(['all', year_month]) AS period FROM dashboard_records)
    JOIN chosen USING (county_or_parish)
    WHERE period IS NOT NULL
    GROUP BY 1, 2),
parties AS (
    SELECT county_or_parish, kind, party_name, email,
        count(*)::DOUBLE AS units, round_even(fsum(close_price) * 1e2, 0) / 1e2 AS volume
    FROM party_sales JOIN chosen USING (county_or_parish)
    GROUP BY ALL)
SELECT 'county_or_parish' AS area_level, county_or_parish AS area, split_part(name, ' ', 1) AS section,
    split_part(name, ' ', 2) AS measure_name, period, 0 AS rank_no, NULL AS party_name, NULL AS email, figure
FROM periods UNPIVOT INCLUDE NULLS (figure FOR name IN (COLUMNS(* EXCLUDE (county_or_parish, period))))
UNION ALL
SELECT 'county_or_parish', county_or_parish, kind, ranking, 'all',
    (row_number() OVER (PARTITION BY kind, ranking ORDER BY figure DESC, party_name, email))::INT AS rank_no,
    party_name, email, figure
FROM parties UNPIVOT (figure FOR ranking IN (volume, units))
QUALIFY rank_no <= 5

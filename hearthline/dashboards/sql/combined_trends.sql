SELECT coalesce(year_month, listing_month) AS year_month,
    months.* EXCLUDE (year_month, closed_sales_count),
    coalesce(closed_sales_count, 0) AS closed_sales_count,
    coalesce(keyed, 0) AS new_listings_count,
    round_even(coalesce(closed_sales_count, 0) / nullif(keyed, 0) * 1e4, 0) / 1e4 AS absorption_rate
FROM trimmed_months AS months
FULL JOIN (SELECT year_month AS listing_month, count(listing_key) AS keyed FROM valid_listings GROUP BY 1)
    ON year_month IS NOT DISTINCT FROM listing_month

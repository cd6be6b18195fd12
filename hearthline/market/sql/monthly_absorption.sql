SELECT year_month,
    count(*) FILTER (dataset = 'listings') AS new_listings,
    count(*) FILTER (dataset = 'sold') AS sales_count,
    round_even(sales_count / nullif(new_listings, 0) * 1e4, 0) / 1e4 AS absorption_rate
FROM valid_records
GROUP BY year_month

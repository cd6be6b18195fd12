SELECT year_month,
    count(*) FILTER (dataset = 'listings') AS new_listings,
    count(*) FILTER (dataset = 'sold') AS sales_count
FROM valid_records
GROUP BY year_month

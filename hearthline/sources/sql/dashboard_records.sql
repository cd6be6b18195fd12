-- What dashboards show: trimmed sales and untrimmed listings.
SELECT * FROM trimmed_sales UNION ALL SELECT * FROM valid_listings

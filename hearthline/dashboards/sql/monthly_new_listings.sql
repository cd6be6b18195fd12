SELECT year_month,
    count(listing_key) AS new_listings_count,
    round_even(median(list_price) * 1e2, 0) / 1e2 AS median_list_price
FROM valid_listings
GROUP BY year_month

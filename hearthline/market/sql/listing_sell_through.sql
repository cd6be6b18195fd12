WITH homes AS (
    SELECT first(listing_contract_date::DATE ORDER BY row_id) FILTER (dataset = 'listings') AS listed_on,
        last(close_date::DATE ORDER BY row_id) FILTER (dataset = 'sold') AS closed_on,
        if(closed_on >= listed_on, closed_on - listed_on, NULL) AS wait
    FROM residential_records
    WHERE listing_key IS NOT NULL
    GROUP BY listing_key)
SELECT strftime(listed_on, '%Y-%m') AS listing_month,
    count(*) AS listed,
    count(wait) AS closed,
    count(*) FILTER (wait <= 60) AS closed_60d,
    count(*) FILTER (wait <= 90) AS closed_90d,
    count(*) FILTER (wait <= 180) AS closed_180d,
    count(wait) / count(*) AS sell_through,
    median(wait) AS median_wait_days
FROM homes
WHERE listed_on IS NOT NULL
GROUP BY ALL

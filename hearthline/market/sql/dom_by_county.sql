SELECT county_or_parish, dom_bucket, count(*) AS count
FROM valid_sales
WHERE county_or_parish IS NOT NULL AND dom_bucket IS NOT NULL
GROUP BY ALL

SELECT dataset,
    (row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, district_name))::INT AS rank_no,
    district_name,
    count(*) AS row_count
FROM valid_records
JOIN district_points USING (longitude, latitude)
WHERE district_name IS NOT NULL
GROUP BY dataset, district_name
QUALIFY rank_no <= 10

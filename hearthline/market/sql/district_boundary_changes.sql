WITH sales AS (
    SELECT min(district_name) FILTER (edition = 'present') AS old_district,
        min(district_name) FILTER (edition = 'published') AS new_district
    FROM residential_records
    LEFT JOIN points_in_districts USING (longitude, latitude)
    WHERE dataset = 'sold' AND longitude IS NOT NULL AND latitude IS NOT NULL
    GROUP BY row_id)
SELECT old_district, new_district, count(*) AS sales_count, old_district IS DISTINCT FROM new_district AS changed
FROM sales
GROUP BY old_district, new_district

WITH records AS (
    SELECT dataset, row_id, rate_30yr_fixed, latitude, longitude, count(district_id) AS districts
    FROM valid_records
    LEFT JOIN month_rates USING (year_month)
    LEFT JOIN district_points USING (longitude, latitude)
    GROUP BY ALL)
SELECT dataset,
    count(*) AS valid_rows,
    count(*) FILTER (rate_30yr_fixed IS NULL) AS without_rate,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS without_coordinates,
    count(*) FILTER (districts >= 1) AS in_district,
    count(*) FILTER (districts = 0) AS in_no_district,
    count(*) FILTER (districts >= 2) AS in_several_districts,
    sum(greatest(districts, 1))::BIGINT AS joined_rows
FROM records
GROUP BY dataset

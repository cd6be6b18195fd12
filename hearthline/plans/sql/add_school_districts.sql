SELECT dataset, row_id, district_id, district_name
FROM valid_records
LEFT JOIN district_points USING (longitude, latitude)

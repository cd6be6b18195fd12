SELECT dataset, file_name AS source_file,
    count(*) AS record_count,
    count(DISTINCT field['ListingKey']) AS key_count,
    count(DISTINCT field['City']) AS city_count
FROM extract_records
WHERE field['PropertyType'] = 'Residential'
GROUP BY dataset, file_name

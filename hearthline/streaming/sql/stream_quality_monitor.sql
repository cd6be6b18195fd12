SELECT source_file,
    count(*) AS row_count,
    count(property_type) AS residential_rows,
    count(failed_rule) AS invalid_rows,
    count(property_type) FILTER (
        (latitude BETWEEN 32.5 AND 42 AND longitude BETWEEN -124.5 AND -114.1) IS NOT TRUE) AS bad_coordinate_rows,
    count(property_type) FILTER (year_month IS NULL) AS undated_rows,
    count(*) FILTER (replace(year_month, '-', '') < regexp_extract(source_file, '\d{6}')) AS late_rows
FROM (SELECT 'listings' AS dataset, row_id, source_file FROM listings)
LEFT JOIN residential_records USING (dataset, row_id, source_file)
GROUP BY source_file

SELECT dataset, listing_key,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    any_value(versions) AS version_count,
    arg_min(source_file, row_id) AS first_file,
    arg_max(source_file, row_id) AS last_file
FROM loaded_records
JOIN (
    SELECT dataset, listing_key, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (row_id, source_file) FROM loaded_records)
    GROUP BY ALL) USING (dataset, listing_key)
GROUP BY ALL
HAVING count(*) > 1

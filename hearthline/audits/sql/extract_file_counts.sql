SELECT file_name, dataset, status, column_count,
    if(status = 'selected', coalesce(records, 0), NULL) AS record_count,
    if(status = 'selected', coalesce(residential, 0), NULL) AS residential_count
FROM extract_files
LEFT JOIN (SELECT file_name, len(fields)::INT AS column_count FROM extract_rows WHERE line_no = 0) USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS records, count(*) FILTER (field['PropertyType'] = 'Residential') AS residential
    FROM extract_records GROUP BY file_name) USING (file_name)

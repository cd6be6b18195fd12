-- Every record of the selected files as a map from header name to text, missing values left out.
SELECT dataset, file_name, line_no,
    row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
    map_from_entries([(name, fields[list_position(names, name)]) FOR name IN list_distinct(names)
        IF fields[list_position(names, name)]
            NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')]) AS field
FROM extract_rows
JOIN (SELECT file_name, fields AS names FROM extract_rows WHERE line_no = 0) USING (file_name)
WHERE line_no > 0

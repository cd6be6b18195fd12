WITH headers AS (
    SELECT dataset, fields, count(*) OVER (PARTITION BY dataset) AS files FROM extract_rows WHERE line_no = 0),
presence AS (
    SELECT dataset, column_name, count(*) AS files_with, max(files) - count(*) AS files_without
    FROM (SELECT dataset, files, unnest(list_distinct(fields)) AS column_name FROM headers)
    GROUP BY dataset, column_name),
entries AS (
    SELECT dataset, unnest(map_keys(field)) AS column_name, unnest(map_values(field)) AS text FROM extract_records)
SELECT dataset, column_name, files_with, files_without,
    count(text) AS value_count,
    count(*) FILTER (regexp_full_match(text, ' *[+-]?\d+ *')) AS integer_count,
    count(*) FILTER (regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) AS number_count,
    CASE
        WHEN value_count = 0 THEN 'empty'
        WHEN integer_count = value_count THEN 'integer'
        WHEN number_count = value_count THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM presence
LEFT JOIN entries USING (dataset, column_name)
GROUP BY dataset, column_name, files_with, files_without

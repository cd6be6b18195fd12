SELECT dataset, year_month,
    count(*) AS row_count,
    count(DISTINCT source_file) AS source_files,
    count(*) FILTER (regexp_extract(source_file, '\d{6}') > replace(year_month, '-', '')) AS late_rows,
    min(event_time) AS first_event,
    max(event_time) AS last_event
FROM residential_records
GROUP BY dataset, year_month

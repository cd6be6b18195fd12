SELECT DISTINCT file_name,
    CASE WHEN file_name GLOB 'Listing*.csv' THEN 'listings' WHEN file_name GLOB 'Sold*.csv' THEN 'sold' END AS dataset,
    CASE
        WHEN dataset IS NULL THEN 'ignored'
        WHEN file_name ILIKE '%filled%' THEN 'skipped'
        ELSE 'selected'
    END AS status
FROM extract_lines

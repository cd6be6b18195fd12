SELECT dataset, property_type,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share,
    (property_type = 'Residential') IS TRUE AS kept
FROM loaded_records
GROUP BY dataset, property_type

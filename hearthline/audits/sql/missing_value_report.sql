WITH counts AS (
    SELECT dataset, count(*) AS total, count(COLUMNS(* EXCLUDE (dataset, row_id, source_file)))
    FROM loaded_records
    WHERE property_type = 'Residential'
    GROUP BY dataset)
SELECT dataset, column_name,
    total - filled AS missing_count,
    round_even(missing_count / total * 100 * 1e2, 0) / 1e2 AS missing_percent,
    missing_percent > 90 AS reported_sparse,
    missing_count * 10 > total * 9 AS dropped
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, total)) INTO NAME column_name VALUE filled)

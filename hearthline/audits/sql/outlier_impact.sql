WITH impact(metric, before_value, after_value) AS (
    SELECT 'row_count', (SELECT count(*) FROM valid_sales)::DOUBLE, (SELECT count(*) FROM trimmed_sales)::DOUBLE
    UNION ALL
    SELECT field_name, median(field_value), median(field_value) FILTER (kept)
    FROM (SELECT *, row_id IN (SELECT row_id FROM trimmed_sales) AS kept FROM fenced_values)
    GROUP BY field_name)
SELECT *, after_value - before_value AS difference FROM impact

WITH buckets AS (
    SELECT unnest(['sold', 'listings']) AS dataset, *
    FROM (VALUES (1, '0-7 days'), (2, '8-30 days'), (3, '31-90 days'), (4, '90+ days'))
        AS labels(bucket_no, dom_bucket))
SELECT dataset, bucket_no, dom_bucket, count(row_id) AS row_count
FROM buckets
LEFT JOIN valid_records USING (dataset, dom_bucket)
GROUP BY ALL

WITH lags AS (
    SELECT dataset, year_month,
        date_diff('month', event_time, strptime(regexp_extract(source_file, '\d{6}'), '%Y%m')) AS late
    FROM valid_records)
SELECT dataset, year_month,
    greatest(late, 0)::INT AS lag_months,
    count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY dataset, year_month ORDER BY lag_months)
        / sum(count(*)) OVER (PARTITION BY dataset, year_month) AS reported_share
FROM lags
WHERE late IS NOT NULL
GROUP BY dataset, year_month, lag_months

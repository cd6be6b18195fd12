SELECT field_name, q1, q3, q3 - q1 AS iqr, lower_fence, upper_fence,
    count(*) FILTER (is_outlier) AS flagged_count,
    count(*) FILTER (is_outlier) / count(*) * 100 AS flagged_percent
FROM fenced_values
GROUP BY ALL

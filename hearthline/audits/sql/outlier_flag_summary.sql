WITH raised AS (
    SELECT coalesce(list(field_name) FILTER (is_outlier), []) AS fields FROM fenced_values GROUP BY row_id),
counts AS (
    SELECT flag_name, count(*) AS sales
    FROM (
        SELECT unnest([if(len(fields) = 0, 'no_outlier', 'any_outlier'), if(len(fields) = 1, 'only_' || fields[1], NULL)])
        FROM raised) named(flag_name)
    GROUP BY flag_name)
SELECT flag_name, coalesce(sales, 0) AS sales_count,
    sales_count / nullif((SELECT count(*) FROM raised), 0) * 100 AS sales_percent
FROM unnest(['any_outlier', 'no_outlier', 'only_close_price', 'only_living_area', 'only_days_on_market',
    'only_price_per_sqft', 'only_list_to_close_ratio']) flags(flag_name)
LEFT JOIN counts USING (flag_name)

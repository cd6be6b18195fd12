WITH runs AS (
    SELECT DISTINCT regexp_extract(source_file, '\d{6}') AS run_month FROM sold WHERE run_month <> ''),
seen AS (
    SELECT *
    FROM (SELECT *, regexp_extract(source_file, '\d{6}') AS delivery FROM valid_sales)
    JOIN runs ON delivery <> '' AND delivery <= run_month),
outliers AS (
    SELECT DISTINCT run_month, row_id, false AS inside
    FROM (
        SELECT *, quantile_cont(amount, [0.25, 0.75]) OVER (PARTITION BY run_month, measure) AS q
        FROM seen
        UNPIVOT (amount FOR measure IN (close_price, living_area, days_on_market, price_per_sqft, list_to_close_ratio)))
    WHERE amount < q[1] - 1.5 * (q[2] - q[1]) OR amount > q[2] + 1.5 * (q[2] - q[1])),
judged AS (
    SELECT *, inside IS NULL AS kept, lag(inside IS NULL) OVER (PARTITION BY row_id ORDER BY run_month) AS kept_before
    FROM seen LEFT JOIN outliers USING (run_month, row_id))
SELECT run_month, year_month,
    count(*) AS seen_sales,
    count(*) FILTER (kept) AS closed_sales,
    count(*) FILTER (kept AND delivery = run_month) AS added_sales,
    count(*) FILTER (kept AND NOT kept_before) AS readmitted_sales,
    count(*) FILTER (kept_before AND NOT kept) AS newly_trimmed_sales,
    median(close_price) FILTER (kept) AS median_close_price,
    lag(median(close_price) FILTER (kept)) OVER (PARTITION BY year_month ORDER BY run_month) AS previous_median_close_price,
    median(days_on_market) FILTER (kept) AS median_dom
FROM judged
GROUP BY run_month, year_month

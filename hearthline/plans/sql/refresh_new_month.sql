WITH sales AS (
    SELECT *,
        regexp_extract(source_file, '\d{6}') = (SELECT max(regexp_extract(source_file, '\d{6}')) FROM sold) AS is_new
    FROM valid_sales)
SELECT year_month,
    count(*) AS sales_count,
    count(*) FILTER (is_new) AS added_sales,
    fsum(close_price) AS total_close_price,
    median(close_price) AS median_close_price,
    median(days_on_market) AS median_dom,
    added_sales > 0 AS rebuilt
FROM sales
GROUP BY year_month

WITH sales AS (
    SELECT county_or_parish, date_trunc('month', close_date) AS first_day, close_price
    FROM valid_sales
    WHERE county_or_parish IS NOT NULL AND close_date IS NOT NULL),
months AS (
    SELECT county_or_parish, first_day, count(*) AS sales_count, median(close_price) AS price FROM sales GROUP BY ALL)
SELECT this.county_or_parish,
    strftime(this.first_day, '%Y-%m') AS year_month,
    this.sales_count,
    this.price AS median_close_price,
    this.price / month_ago.price - 1 AS month_change,
    this.price / year_ago.price - 1 AS year_change,
    (SELECT median(close_price) FROM sales
        WHERE sales.county_or_parish = this.county_or_parish
            AND sales.first_day BETWEEN this.first_day - INTERVAL 2 MONTH AND this.first_day) AS rolling_median_3m
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.county_or_parish = this.county_or_parish AND month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.county_or_parish = this.county_or_parish AND year_ago.first_day = this.first_day - INTERVAL 1 YEAR

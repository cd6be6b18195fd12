-- The payment is the loan over the present value of 360 monthly payments of 1.
WITH months AS (
    SELECT county_or_parish, year_month, strftime(min(close_date) - INTERVAL 1 YEAR, '%Y-%m') AS a_year_earlier,
        median(close_price) AS price
    FROM valid_sales
    WHERE county_or_parish IS NOT NULL AND year_month IS NOT NULL
    GROUP BY county_or_parish, year_month),
loans AS (
    SELECT *, price * 0.8 / list_sum([(1 + rate_30yr_fixed / 1200) ^ (-n) FOR n IN range(1, 361)]) AS payment
    FROM months LEFT JOIN month_rates USING (year_month))
SELECT this.county_or_parish, this.year_month, this.price AS median_close_price, this.rate_30yr_fixed,
    this.payment AS monthly_payment,
    this.payment / earlier.payment - 1 AS payment_year_change,
    this.price / earlier.price - 1 AS price_effect,
    (this.payment / this.price) / (earlier.payment / earlier.price) - 1 AS rate_effect
FROM loans AS this
LEFT JOIN loans AS earlier
    ON earlier.county_or_parish = this.county_or_parish AND earlier.year_month = this.a_year_earlier

WITH months AS (
    SELECT county_or_parish, date_trunc('month', close_date) AS first_day,
        median(close_price) AS price, median(days_on_market) AS dom, count(*) AS sales
    FROM valid_sales
    WHERE county_or_parish IS NOT NULL AND close_date IS NOT NULL
    GROUP BY ALL)
SELECT county_or_parish, lag_months,
    count(rate_30yr_fixed) AS month_count,
    if(month_count >= 3, nullif(corr(rate_30yr_fixed, price), 'NaN'::DOUBLE), NULL) AS price_corr,
    if(month_count >= 3, nullif(corr(rate_30yr_fixed, dom), 'NaN'::DOUBLE), NULL) AS dom_corr,
    if(month_count >= 3, nullif(corr(rate_30yr_fixed, sales), 'NaN'::DOUBLE), NULL) AS sales_corr
FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM months)
LEFT JOIN month_rates ON year_month = strftime(first_day - to_months(lag_months), '%Y-%m')
GROUP BY county_or_parish, lag_months

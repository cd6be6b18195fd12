WITH RECURSIVE passes(county_or_parish, pass_no, prices) AS (
    SELECT county_or_parish, 0, list(close_price) FROM valid_sales WHERE county_or_parish IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT county_or_parish, pass_no + 1, kept
    FROM (
        SELECT *, [price FOR price IN prices IF price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS kept
        FROM (
            SELECT *, list_aggregate(prices, 'quantile_cont', 0.25) AS q1,
                list_aggregate(prices, 'quantile_cont', 0.75) AS q3
            FROM passes))
    WHERE len(kept) < len(prices)),
outcomes AS (
    SELECT county_or_parish, max(pass_no) AS rounds, max(len(prices)) AS sales, arg_max(prices, pass_no) AS kept,
        list_aggregate(kept, 'quantile_cont', 0.25) AS q1, list_aggregate(kept, 'quantile_cont', 0.75) AS q3
    FROM passes
    GROUP BY county_or_parish)
SELECT county_or_parish, rounds,
    len(kept) AS kept_count,
    sales - len(kept) AS removed_count,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence,
    list_median(kept) AS median_close_price
FROM outcomes

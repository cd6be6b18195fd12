SELECT strftime(observation_date, '%Y-%m') AS year_month,
    count(*) AS week_count,
    round_even(sum(round(rate * 1e8)) / (count(*) * 1e4), 0) / 1e4 AS rate_30yr_fixed
FROM usable_weeks
GROUP BY ALL

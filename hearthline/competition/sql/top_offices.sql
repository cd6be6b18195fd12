SELECT list_office_name,
    count(*) AS units_sold,
    round_even(fsum(close_price) * 1e2, 0) / 1e2 AS total_sales_volume,
    round_even(median(close_price) * 1e2, 0) / 1e2 AS median_close_price,
    round_even(median(days_on_market) * 1e2, 0) / 1e2 AS median_dom,
    round_even(median(price_per_sqft) * 1e2, 0) / 1e2 AS median_price_per_sqft,
    round_even(sum(round(close_to_original_list_ratio * 1e4)) / (count(original_list_price) * 1e2), 0) / 1e2
        AS avg_close_to_orig,
    count(DISTINCT list_agent_full_name) AS unique_agents
FROM trimmed_sales
WHERE list_office_name IS NOT NULL
GROUP BY list_office_name
ORDER BY total_sales_volume DESC, list_office_name
LIMIT 100

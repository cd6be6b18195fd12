WITH sales AS (
    SELECT *,
        count(county_or_parish) OVER (PARTITION BY party_name, email, county_or_parish) AS in_county,
        count(city) OVER (PARTITION BY party_name, email, city) AS in_city
    FROM party_sales
    WHERE kind = 'agent')
SELECT list_agent_full_name, list_agent_email,
    count(*) AS units_sold,
    round_even(fsum(close_price) * 1e2, 0) / 1e2 AS total_sales_volume,
    round_even(median(close_price) * 1e2, 0) / 1e2 AS median_close_price,
    round_even(median(days_on_market) * 1e2, 0) / 1e2 AS median_dom,
    round_even(median(price_per_sqft) * 1e2, 0) / 1e2 AS median_price_per_sqft,
    round_even(sum(round(close_to_original_list_ratio * 1e4)) / (count(original_list_price) * 1e2), 0) / 1e2
        AS avg_close_to_orig,
    first(list_office_name ORDER BY latitude IS NULL OR longitude IS NULL, row_id)
        FILTER (list_office_name IS NOT NULL) AS office_name,
    first(county_or_parish ORDER BY in_county DESC, county_or_parish) AS county,
    first(sales.city ORDER BY in_city DESC, sales.city) AS city
FROM sales
GROUP BY list_agent_full_name, list_agent_email
ORDER BY total_sales_volume DESC, list_agent_full_name, list_agent_email
LIMIT 100

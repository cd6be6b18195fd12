WITH totals AS (
    SELECT filter_id, list_agent_full_name, list_agent_email,
        count(*) AS units_sold, round_even(fsum(close_price) * 1e2, 0) / 1e2 AS total_sales_volume
    FROM filtered_records
    WHERE dataset = 'sold' AND list_agent_full_name IS NOT NULL AND list_agent_email IS NOT NULL
    GROUP BY ALL)
SELECT filter_id, rank_by,
    (row_number() OVER (PARTITION BY filter_id, rank_by
        ORDER BY if(rank_by = 'units', units_sold, total_sales_volume) DESC, list_agent_full_name, list_agent_email)
    )::INT AS rank_no,
    list_agent_full_name, list_agent_email, units_sold, total_sales_volume
FROM (SELECT *, unnest(['volume', 'units']) AS rank_by FROM totals)
QUALIFY rank_no <= 100

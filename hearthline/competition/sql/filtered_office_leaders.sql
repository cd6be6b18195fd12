WITH totals AS (
    SELECT filter_id, list_office_name,
        count(*) AS units_sold, round_even(fsum(close_price) * 1e2, 0) / 1e2 AS total_sales_volume
    FROM filtered_records
    WHERE dataset = 'sold' AND list_office_name IS NOT NULL
    GROUP BY ALL)
SELECT filter_id, rank_by,
    (row_number() OVER (PARTITION BY filter_id, rank_by
        ORDER BY if(rank_by = 'units', units_sold, total_sales_volume) DESC, list_office_name))::INT AS rank_no,
    list_office_name, units_sold, total_sales_volume
FROM (SELECT *, unnest(['volume', 'units']) AS rank_by FROM totals)
QUALIFY rank_no <= 100

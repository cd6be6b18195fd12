WITH totals AS (
    SELECT area_level, area, kind, party_name, email,
        count(*) AS units_sold, round_even(fsum(close_price) * 1e2, 0) / 1e2 AS total_sales_volume
    FROM party_sales
    UNPIVOT (area FOR area_level IN (county_or_parish, city, postal_code))
    GROUP BY ALL)
SELECT area_level, area, kind, rank_by,
    (row_number() OVER (PARTITION BY area_level, area, kind, rank_by
        ORDER BY if(rank_by = 'units', units_sold, total_sales_volume) DESC, party_name, email))::INT AS rank_no,
    party_name, email, units_sold, total_sales_volume
FROM (SELECT *, unnest(['volume', 'units']) AS rank_by FROM totals)
QUALIFY rank_no <= 5

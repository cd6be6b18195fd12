SELECT kind,
    (row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, party_name, email))::INT AS rank_no,
    party_name, email,
    count(*) AS units_sold,
    round_even(fsum(close_price) * 1e2, 0) / 1e2 AS total_sales_volume
FROM party_sales
GROUP BY kind, party_name, email
QUALIFY rank_no <= 100

WITH offices AS (
    SELECT county_or_parish, year(close_date)::INT AS close_year, list_office_name,
        count(*) AS units_sold,
        fsum(close_price) AS sales_volume,
        count(*) FILTER (buyer_office_name = list_office_name) AS in_house_units
    FROM valid_sales
    WHERE county_or_parish IS NOT NULL AND close_date IS NOT NULL AND list_office_name IS NOT NULL
    GROUP BY ALL),
shares AS (
    SELECT *,
        sales_volume / sum(sales_volume) OVER (PARTITION BY county_or_parish, close_year) AS volume_share,
        (rank() OVER (PARTITION BY county_or_parish, close_year ORDER BY units_sold DESC))::INT AS units_rank
    FROM offices)
SELECT *, sum(volume_share ^ 2) OVER (PARTITION BY county_or_parish, close_year) AS concentration FROM shares

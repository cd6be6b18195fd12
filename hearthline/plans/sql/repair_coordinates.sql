WITH sourced AS (
    SELECT dataset, row_id, postal_code, latitude AS north, longitude AS east,
        CASE
            WHEN north BETWEEN 32.5 AND 42 AND east BETWEEN -124.5 AND -114.1 THEN 'given'
            WHEN north BETWEEN 32.5 AND 42 AND east BETWEEN 114.1 AND 124.5 THEN 'sign'
            WHEN east BETWEEN 32.5 AND 42 AND north BETWEEN -124.5 AND -114.1 THEN 'swapped'
        END AS own_source
    FROM valid_records),
centres AS (
    SELECT postal_code, median(north) AS centre_north, median(east) AS centre_east
    FROM sourced WHERE own_source = 'given' GROUP BY postal_code),
repaired AS (
    SELECT dataset, row_id, coalesce(own_source, if(centre_north IS NULL, 'none', 'postal_code')) AS position_source,
        CASE WHEN own_source IS NULL THEN centre_north WHEN own_source = 'swapped' THEN east ELSE north END AS y,
        CASE WHEN own_source IS NULL THEN centre_east WHEN own_source = 'swapped' THEN north ELSE -abs(east) END AS x
    FROM sourced LEFT JOIN centres USING (postal_code)),
edges AS (
    SELECT district_id, district_name, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2,
        unnest(generate_series(floor(least(x1, x2) * 500)::BIGINT, floor(greatest(x1, x2) * 500)::BIGINT)) AS lane
    FROM (
        SELECT district_id, district_name, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (
            SELECT district_id, district_name, unnest(flatten(boundary)) AS ring
            FROM school_districts WHERE district_type = 'Unified'))),
memberships AS (
    SELECT dataset, row_id, district_name
    FROM (
        SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS turn
        FROM repaired JOIN edges ON lane = floor(x * 500) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
    GROUP BY dataset, row_id, district_id, district_name
    HAVING count(*) FILTER ((x1 > x) <> (x2 > x) AND turn * sign(x2 - x1) < 0) % 2 = 1
        AND NOT bool_or(turn = 0 AND y BETWEEN least(y1, y2) AND greatest(y1, y2)))
SELECT dataset, row_id, position_source, y AS latitude, x AS longitude, min(district_name) AS district_name
FROM repaired LEFT JOIN memberships USING (dataset, row_id)
GROUP BY ALL

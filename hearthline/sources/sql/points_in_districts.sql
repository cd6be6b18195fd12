-- Every occurring pair of coordinates with each present or published district that strictly contains it.
-- It casts a ray to the north, whereas the library casts one to the east.
WITH districts AS (
    SELECT 'present' AS edition, district_id, district_name, boundary
    FROM school_districts WHERE district_type = 'Unified'
    UNION ALL
    SELECT 'published', row_number() OVER (ORDER BY file_name, feature_no), district_name, boundary
    FROM published_districts),
polygons AS (
    SELECT * EXCLUDE (boundary), generate_subscripts(boundary, 1) AS polygon_no, unnest(boundary) AS rings
    FROM districts),
edges AS (
    SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2,
        unnest(generate_series(floor(least(x1, x2) * 500)::BIGINT, floor(greatest(x1, x2) * 500)::BIGINT)) AS lane
    FROM (
        SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (SELECT * EXCLUDE (rings), unnest(rings) AS ring FROM polygons))),
encounters AS (
    SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS turn
    FROM (SELECT DISTINCT longitude, latitude FROM loaded_records)
    JOIN edges ON lane = floor(longitude * 500) AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
SELECT DISTINCT edition, district_id, district_name, longitude, latitude
FROM encounters
GROUP BY edition, district_id, district_name, longitude, latitude, polygon_no
HAVING count(*) FILTER ((x1 > longitude) <> (x2 > longitude) AND turn * sign(x2 - x1) < 0) % 2 = 1
    AND NOT bool_or(turn = 0 AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2))

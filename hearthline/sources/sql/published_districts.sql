-- The unified districts of the GeoJSON files, in degrees.
WITH documents AS MATERIALIZED (
    SELECT file_name,
        coalesce(file_text ->> '$.crs.properties.name', 'CRS84') AS crs,
        file_text -> '$.features[*]' AS features
    FROM boundary_files),
shapes AS MATERIALIZED (
    SELECT file_name, feature_no::INT AS feature_no,
        feature ->> '$.properties.DistrictName' AS district_name,
        feature ->> '$.properties.CountyName' AS county_name,
        suffix(crs, '3857') AS in_metres,
        CASE feature ->> '$.geometry.type'
            WHEN 'Polygon' THEN [(feature -> '$.geometry.coordinates')::DOUBLE[][][]]
            WHEN 'MultiPolygon' THEN (feature -> '$.geometry.coordinates')::DOUBLE[][][][]
        END AS polygons
    FROM (
        SELECT file_name, crs, unnest(features) AS feature, generate_subscripts(features, 1) AS feature_no
        FROM documents)
    WHERE regexp_matches(crs, '(CRS84|4326|3857)$') AND (feature ->> '$.properties.DistrictType') = 'Unified')
SELECT file_name, feature_no, district_name, county_name,
    [[[if(in_metres, [degrees(v[1] / 6378137), degrees(atan(sinh(v[2] / 6378137)))], v)
        FOR v IN ring] FOR ring IN polygon] FOR polygon IN polygons] AS boundary
FROM shapes

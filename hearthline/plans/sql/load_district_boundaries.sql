SELECT file_name, feature_no, district_name, county_name,
    coalesce(len(boundary), 0)::INT AS polygon_count,
    coalesce(len(flatten(boundary)), 0)::INT AS ring_count,
    coalesce(len(vertices), 0)::INT AS vertex_count,
    list_min([v[1] FOR v IN vertices]) AS min_longitude,
    list_max([v[1] FOR v IN vertices]) AS max_longitude,
    list_min([v[2] FOR v IN vertices]) AS min_latitude,
    list_max([v[2] FOR v IN vertices]) AS max_latitude
FROM (SELECT *, flatten(flatten(boundary)) AS vertices FROM published_districts)

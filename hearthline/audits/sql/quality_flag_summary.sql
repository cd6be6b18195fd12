WITH flags AS (
    SELECT *,
        missing_coords_flag OR zero_coords_flag OR positive_longitude_flag OR out_of_state_flag AS any_geo_issue_flag,
        NOT any_geo_issue_flag AS clean_coords_flag
    FROM quality_flags)
SELECT dataset, replace(flag, '_flag', '') AS flag_name,
    count(*) FILTER (raised) AS flagged_count,
    flagged_count / count(*) * 100 AS flagged_percent
FROM (UNPIVOT flags ON COLUMNS('_flag$') INTO NAME flag VALUE raised)
GROUP BY dataset, flag

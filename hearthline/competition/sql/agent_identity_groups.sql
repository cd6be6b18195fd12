WITH RECURSIVE mentions AS (
    SELECT [list_agent_full_name, list_agent_email] AS pair,
        nullif(lower(trim(list_agent_full_name, ' ')), '') AS name_key,
        nullif(lower(trim(list_agent_email, ' ')), '') AS email_key,
        nullif(lower(trim(list_office_name, ' ')), '') AS office_key,
        count(*) AS records
    FROM loaded_records
    WHERE list_agent_full_name IS NOT NULL AND list_agent_email IS NOT NULL
    GROUP BY ALL),
links AS (
    SELECT a.pair, b.pair AS other FROM mentions AS a JOIN mentions AS b USING (email_key)
    UNION
    SELECT a.pair, b.pair FROM mentions AS a JOIN mentions AS b USING (name_key, office_key)),
reachable(pair, member) AS (
    SELECT DISTINCT pair, pair FROM mentions
    UNION
    SELECT reachable.pair, other FROM reachable JOIN links ON links.pair = member)
SELECT pair[1] AS list_agent_full_name, pair[2] AS list_agent_email,
    head[1] AS group_name, head[2] AS group_email, group_size, record_count
FROM (SELECT pair, min(member) AS head, count(*) AS group_size FROM reachable GROUP BY pair)
JOIN (SELECT pair, sum(records)::BIGINT AS record_count FROM mentions GROUP BY pair) USING (pair)

-- Every trimmed sale once for its agent and once for its office.
SELECT 'agent' AS kind, list_agent_full_name AS party_name, list_agent_email AS email, *
FROM trimmed_sales
WHERE list_agent_full_name IS NOT NULL AND list_agent_email IS NOT NULL
UNION ALL
SELECT 'office', list_office_name, NULL, * FROM trimmed_sales WHERE list_office_name IS NOT NULL

WITH rules(rule_no, rule_name) AS (
    VALUES (1, 'close_price'), (2, 'list_price'), (3, 'original_list_price'), (4, 'living_area'), (5, 'days_on_market'))
SELECT dataset, rule_no, rule_name,
    count(*) FILTER (failed_rule = rule_no) AS rows_removed,
    count(*) FILTER (failed_rule IS NULL OR failed_rule > rule_no) AS rows_remaining
FROM residential_records
JOIN rules ON dataset = 'sold' OR rule_no > 1
GROUP BY ALL

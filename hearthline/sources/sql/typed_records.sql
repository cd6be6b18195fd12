-- All records with parsed dates, their event time and its month.
SELECT *,
    if(dataset = 'sold', close_date, listing_contract_date) AS event_time,
    strftime(event_time, '%Y-%m') AS year_month
FROM (
    SELECT COLUMNS(lambda name: NOT suffix(name, '_date')),
        CASE WHEN regexp_full_match(COLUMNS('_date$'), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
            THEN try_strptime(COLUMNS('_date$'), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) END
    FROM loaded_records)

-- The records of the selected files with the readable ones of their values as numbers and as dates.
SELECT *,
    map_from_entries([(entry.key, trim(entry.value)::DOUBLE) FOR entry IN list_filter(map_entries(field),
        lambda e: regexp_full_match(e.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))]) AS number,
    map_from_entries([(entry.key, try_strptime(entry.value, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']))
        FOR entry IN list_filter(map_entries(field),
            lambda e: regexp_full_match(e.value, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}'))]) AS moment
FROM extract_records

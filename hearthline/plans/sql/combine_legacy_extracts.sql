WITH files AS (
    SELECT file_name,
        array_to_string([chr(('0x' || byte)::INT)
            FOR byte IN regexp_extract_all(regexp_replace(hex(file_bytes), '^EFBBBF', ''), '..')], '') AS text
    FROM legacy_files
    WHERE file_name GLOB 'Listing*.csv' OR file_name GLOB 'Sold*.csv'),
split AS (
    SELECT file_name,
        [[if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            FOR line IN regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+')] AS lines
    FROM files),
records AS (
    SELECT file_name, record_no,
        map_from_entries([(name, fields[list_position(names, name)]) FOR name IN list_distinct(names)
            IF fields[list_position(names, name)]
                NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')]) AS field
    FROM (
        SELECT file_name, lines[1] AS names, unnest(lines[2:]) AS fields, generate_subscripts(lines[2:], 1) AS record_no
        FROM split))
SELECT if(prefix(file_name, 'Sold'), 'sold', 'listings') AS dataset, file_name AS source_file, record_no,
    field['ListingKey'] AS listing_key,
    field['ClosePrice'] AS close_price,
    field['ListPrice'] AS list_price,
    field['CloseDate'] AS close_date,
    field['CountyOrParish'] AS county_or_parish,
    field['City'] AS city,
    field['ListOfficeName'] AS list_office_name,
    field['ListAgentFullName'] AS list_agent_full_name
FROM records
WHERE field['PropertyType'] = 'Residential'

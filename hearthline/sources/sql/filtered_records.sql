-- Every dashboard record once for each saved filter that it passes.
SELECT filter_id, records.*
FROM dashboard_records AS records
JOIN dashboard_filters
    ON (coalesce(len(year_months), 0) = 0 OR list_contains(year_months, year_month))
    AND (coalesce(len(counties), 0) = 0 OR list_contains(counties, county_or_parish))
    AND (coalesce(len(cities), 0) = 0 OR list_contains(cities, city))
    AND (coalesce(len(postal_codes), 0) = 0 OR list_contains(postal_codes, postal_code))
    AND (coalesce(len(sub_types), 0) = 0 OR list_contains(sub_types, property_sub_type))

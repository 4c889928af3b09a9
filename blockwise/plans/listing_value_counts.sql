-- listing_value_counts: DuckDB statement of the query's result over the raw tables.
SELECT col AS "column", value, count(*) AS row_count FROM (
    SELECT 'host_is_superhost' AS col, host_is_superhost AS value FROM listings
    UNION ALL SELECT 'host_identity_verified', host_identity_verified FROM listings
    UNION ALL SELECT 'room_type', room_type FROM listings
    UNION ALL SELECT 'property_type', property_type FROM listings
    UNION ALL SELECT 'neighbourhood_group_cleansed', neighbourhood_group_cleansed FROM listings
) GROUP BY col, value ORDER BY row_count DESC

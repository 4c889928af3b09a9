-- clean_listings: DuckDB statement of the query's result over the raw tables.
WITH clean_listings AS (
    SELECT * FROM (
        SELECT host_total_listings_count, number_of_reviews,
               CAST(TRY_CAST(trunc(TRY_CAST(replace(price, '$', '') AS DOUBLE) / 10) AS INTEGER) * 10 AS INTEGER) AS price_range,
               CAST(round(floor(review_scores_rating / CAST(0.05 AS DOUBLE)) * CAST(0.05 AS DOUBLE), 2) AS DOUBLE) AS rating_range,
               lower(neighbourhood_cleansed) AS neighbourhood_lower,
               CAST(CASE WHEN host_is_superhost = 't' THEN 1 ELSE 0 END AS INTEGER) AS superhost,
               CAST(CASE WHEN host_identity_verified = 't' THEN 1 ELSE 0 END AS INTEGER) AS host_verified,
               CAST(CASE WHEN lower(host_neighbourhood) = lower(neighbourhood_cleansed) THEN 1 ELSE 0 END AS INTEGER) AS neighbourhood_match
        FROM listings
    ) WHERE price_range IS NOT NULL AND rating_range IS NOT NULL
)
SELECT * FROM clean_listings

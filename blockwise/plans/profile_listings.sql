-- profile_listings: DuckDB statement of the query's result over the raw tables.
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
SELECT '*' AS "column", 'count' AS statistic, CAST(NULL AS VARCHAR) AS item, CAST(count(*) AS DOUBLE) AS value FROM clean_listings
UNION ALL
SELECT 'rating_range', 'mean', NULL, CAST(avg(rating_range) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'rating_range', 'median', NULL, CAST(quantile_disc(rating_range, 0.5) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'rating_range', 'mode', NULL, CAST((SELECT rating_range FROM clean_listings WHERE rating_range IS NOT NULL GROUP BY rating_range ORDER BY count(*) DESC, rating_range ASC LIMIT 1) AS DOUBLE)
UNION ALL
SELECT 'rating_range', 'stddev', NULL, CAST(stddev_samp(rating_range) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'price_range', 'mean', NULL, CAST(avg(price_range) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'price_range', 'median', NULL, CAST(quantile_disc(price_range, 0.5) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'price_range', 'mode', NULL, CAST((SELECT price_range FROM clean_listings WHERE price_range IS NOT NULL GROUP BY price_range ORDER BY count(*) DESC, price_range ASC LIMIT 1) AS DOUBLE)
UNION ALL
SELECT 'price_range', 'stddev', NULL, CAST(stddev_samp(price_range) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'host_total_listings_count', 'mean', NULL, CAST(avg(host_total_listings_count) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'host_total_listings_count', 'median', NULL, CAST(quantile_disc(host_total_listings_count, 0.5) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'host_total_listings_count', 'mode', NULL, CAST((SELECT host_total_listings_count FROM clean_listings WHERE host_total_listings_count IS NOT NULL GROUP BY host_total_listings_count ORDER BY count(*) DESC, host_total_listings_count ASC LIMIT 1) AS DOUBLE)
UNION ALL
SELECT 'host_total_listings_count', 'stddev', NULL, CAST(stddev_samp(host_total_listings_count) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'number_of_reviews', 'mean', NULL, CAST(avg(number_of_reviews) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'number_of_reviews', 'median', NULL, CAST(quantile_disc(number_of_reviews, 0.5) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'number_of_reviews', 'mode', NULL, CAST((SELECT number_of_reviews FROM clean_listings WHERE number_of_reviews IS NOT NULL GROUP BY number_of_reviews ORDER BY count(*) DESC, number_of_reviews ASC LIMIT 1) AS DOUBLE)
UNION ALL
SELECT 'number_of_reviews', 'stddev', NULL, CAST(stddev_samp(number_of_reviews) AS DOUBLE) FROM clean_listings
UNION ALL
SELECT 'superhost', 'frequency', CAST(superhost AS VARCHAR), CAST(count(*) AS DOUBLE) FROM clean_listings GROUP BY superhost
UNION ALL
SELECT 'host_verified', 'frequency', CAST(host_verified AS VARCHAR), CAST(count(*) AS DOUBLE) FROM clean_listings GROUP BY host_verified
UNION ALL
SELECT 'neighbourhood_match', 'frequency', CAST(neighbourhood_match AS VARCHAR), CAST(count(*) AS DOUBLE) FROM clean_listings GROUP BY neighbourhood_match
UNION ALL
SELECT * FROM (SELECT 'neighbourhood_lower', 'top', neighbourhood_lower, CAST(count(*) AS DOUBLE) FROM clean_listings WHERE neighbourhood_lower IS NOT NULL GROUP BY neighbourhood_lower ORDER BY count(*) DESC, neighbourhood_lower ASC LIMIT 5)

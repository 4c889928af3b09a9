-- profile_joined: DuckDB statement of the query's result over the raw tables.
WITH clean_complaints AS (
    SELECT c.boro_nm, c.cmplnt_fr_dt, c.law_cat_cd, c.latitude, c.longitude, c.zip_code, c.precinct_area,
           CAST(CASE WHEN c.law_cat_cd = 'FELONY' THEN 1 ELSE 0 END AS INTEGER) AS binary_col,
           p.neighborhood_label
    FROM complaints c
    JOIN precinct_areas p ON c.precinct_area = p.precinct
    WHERE c.boro_nm IS NOT NULL AND c.cmplnt_fr_dt IS NOT NULL AND c.law_cat_cd IS NOT NULL
      AND c.latitude IS NOT NULL AND NOT isnan(c.latitude)
      AND c.longitude IS NOT NULL AND NOT isnan(c.longitude)
      AND c.zip_code IS NOT NULL AND c.precinct_area IS NOT NULL
      AND regexp_full_match(c.cmplnt_fr_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND CAST(try_strptime(c.cmplnt_fr_dt, '%m/%d/%Y') AS DATE) >= DATE '2017-01-01'
      AND p.neighborhood_label <> 'Unknown'
),
clean_listings AS (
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
),
label_counts AS (
    SELECT neighborhood_label,
           count(*) FILTER (WHERE binary_col = 0) AS non_felony_crimes,
           count(*) FILTER (WHERE binary_col = 1) AS felony_crimes
    FROM clean_complaints GROUP BY neighborhood_label
),
label_pieces AS (
    SELECT unnest(string_split_regex(neighborhood_label, '\s*,\s*')) AS piece, non_felony_crimes, felony_crimes
    FROM label_counts
),
label_names AS (
    SELECT unnest(string_split_regex(piece, '[,\s]+and\s+')) AS name, non_felony_crimes, felony_crimes
    FROM label_pieces
),
neighbourhood_crime_counts AS (
    SELECT lower(regexp_replace(name, '\band\b', '', 'g')) AS neighbourhood_lower,
           CAST(sum(non_felony_crimes) AS BIGINT) AS non_felony_crimes,
           CAST(sum(felony_crimes) AS BIGINT) AS felony_crimes
    FROM label_names GROUP BY 1
),
joined AS (
    SELECT l.host_total_listings_count, l.number_of_reviews, l.price_range, l.rating_range,
           l.superhost, l.host_verified, l.neighbourhood_match, n.non_felony_crimes, n.felony_crimes
    FROM clean_listings l JOIN neighbourhood_crime_counts n ON l.neighbourhood_lower = n.neighbourhood_lower
)
SELECT '*' AS "column", 'count' AS statistic, CAST(NULL AS VARCHAR) AS item, CAST(count(*) AS DOUBLE) AS value FROM joined
UNION ALL
SELECT 'rating_range', 'mean', NULL, CAST(avg(rating_range) AS DOUBLE) FROM joined
UNION ALL
SELECT 'rating_range', 'median', NULL, CAST(quantile_disc(rating_range, 0.5) AS DOUBLE) FROM joined
UNION ALL
SELECT 'rating_range', 'mode', NULL, CAST((SELECT rating_range FROM joined WHERE rating_range IS NOT NULL GROUP BY rating_range ORDER BY count(*) DESC, rating_range ASC LIMIT 1) AS DOUBLE)
UNION ALL
SELECT 'rating_range', 'stddev', NULL, CAST(stddev_samp(rating_range) AS DOUBLE) FROM joined
UNION ALL
SELECT 'price_range', 'mean', NULL, CAST(avg(price_range) AS DOUBLE) FROM joined
UNION ALL
SELECT 'price_range', 'median', NULL, CAST(quantile_disc(price_range, 0.5) AS DOUBLE) FROM joined
UNION ALL
SELECT 'price_range', 'mode', NULL, CAST((SELECT price_range FROM joined WHERE price_range IS NOT NULL GROUP BY price_range ORDER BY count(*) DESC, price_range ASC LIMIT 1) AS DOUBLE)
UNION ALL
SELECT 'price_range', 'stddev', NULL, CAST(stddev_samp(price_range) AS DOUBLE) FROM joined
UNION ALL
SELECT 'host_total_listings_count', 'mean', NULL, CAST(avg(host_total_listings_count) AS DOUBLE) FROM joined
UNION ALL
SELECT 'host_total_listings_count', 'median', NULL, CAST(quantile_disc(host_total_listings_count, 0.5) AS DOUBLE) FROM joined
UNION ALL
SELECT 'host_total_listings_count', 'mode', NULL, CAST((SELECT host_total_listings_count FROM joined WHERE host_total_listings_count IS NOT NULL GROUP BY host_total_listings_count ORDER BY count(*) DESC, host_total_listings_count ASC LIMIT 1) AS DOUBLE)
UNION ALL
SELECT 'host_total_listings_count', 'stddev', NULL, CAST(stddev_samp(host_total_listings_count) AS DOUBLE) FROM joined
UNION ALL
SELECT 'number_of_reviews', 'mean', NULL, CAST(avg(number_of_reviews) AS DOUBLE) FROM joined
UNION ALL
SELECT 'number_of_reviews', 'median', NULL, CAST(quantile_disc(number_of_reviews, 0.5) AS DOUBLE) FROM joined
UNION ALL
SELECT 'number_of_reviews', 'mode', NULL, CAST((SELECT number_of_reviews FROM joined WHERE number_of_reviews IS NOT NULL GROUP BY number_of_reviews ORDER BY count(*) DESC, number_of_reviews ASC LIMIT 1) AS DOUBLE)
UNION ALL
SELECT 'number_of_reviews', 'stddev', NULL, CAST(stddev_samp(number_of_reviews) AS DOUBLE) FROM joined
UNION ALL
SELECT 'non_felony_crimes', 'mean', NULL, CAST(avg(non_felony_crimes) AS DOUBLE) FROM joined
UNION ALL
SELECT 'non_felony_crimes', 'median', NULL, CAST(quantile_disc(non_felony_crimes, 0.5) AS DOUBLE) FROM joined
UNION ALL
SELECT 'non_felony_crimes', 'mode', NULL, CAST((SELECT non_felony_crimes FROM joined WHERE non_felony_crimes IS NOT NULL GROUP BY non_felony_crimes ORDER BY count(*) DESC, non_felony_crimes ASC LIMIT 1) AS DOUBLE)
UNION ALL
SELECT 'non_felony_crimes', 'stddev', NULL, CAST(stddev_samp(non_felony_crimes) AS DOUBLE) FROM joined
UNION ALL
SELECT 'felony_crimes', 'mean', NULL, CAST(avg(felony_crimes) AS DOUBLE) FROM joined
UNION ALL
SELECT 'felony_crimes', 'median', NULL, CAST(quantile_disc(felony_crimes, 0.5) AS DOUBLE) FROM joined
UNION ALL
SELECT 'felony_crimes', 'mode', NULL, CAST((SELECT felony_crimes FROM joined WHERE felony_crimes IS NOT NULL GROUP BY felony_crimes ORDER BY count(*) DESC, felony_crimes ASC LIMIT 1) AS DOUBLE)
UNION ALL
SELECT 'felony_crimes', 'stddev', NULL, CAST(stddev_samp(felony_crimes) AS DOUBLE) FROM joined
UNION ALL
SELECT 'superhost', 'frequency', CAST(superhost AS VARCHAR), CAST(count(*) AS DOUBLE) FROM joined GROUP BY superhost
UNION ALL
SELECT 'host_verified', 'frequency', CAST(host_verified AS VARCHAR), CAST(count(*) AS DOUBLE) FROM joined GROUP BY host_verified
UNION ALL
SELECT 'neighbourhood_match', 'frequency', CAST(neighbourhood_match AS VARCHAR), CAST(count(*) AS DOUBLE) FROM joined GROUP BY neighbourhood_match

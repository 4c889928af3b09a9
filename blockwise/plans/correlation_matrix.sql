-- correlation_matrix: DuckDB statement of the query's result over the raw tables.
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
),
m AS (SELECT stddev_samp(coalesce(CAST(host_total_listings_count AS DOUBLE), 0)) AS sd_host_total_listings_count,
       stddev_samp(coalesce(CAST(number_of_reviews AS DOUBLE), 0)) AS sd_number_of_reviews,
       stddev_samp(coalesce(CAST(price_range AS DOUBLE), 0)) AS sd_price_range,
       stddev_samp(coalesce(CAST(rating_range AS DOUBLE), 0)) AS sd_rating_range,
       stddev_samp(coalesce(CAST(superhost AS DOUBLE), 0)) AS sd_superhost,
       stddev_samp(coalesce(CAST(host_verified AS DOUBLE), 0)) AS sd_host_verified,
       stddev_samp(coalesce(CAST(neighbourhood_match AS DOUBLE), 0)) AS sd_neighbourhood_match,
       stddev_samp(coalesce(CAST(non_felony_crimes AS DOUBLE), 0)) AS sd_non_felony_crimes,
       stddev_samp(coalesce(CAST(felony_crimes AS DOUBLE), 0)) AS sd_felony_crimes,
       corr(coalesce(CAST(host_total_listings_count AS DOUBLE), 0), coalesce(CAST(number_of_reviews AS DOUBLE), 0)) AS r_host_total_listings_count__number_of_reviews,
       corr(coalesce(CAST(host_total_listings_count AS DOUBLE), 0), coalesce(CAST(price_range AS DOUBLE), 0)) AS r_host_total_listings_count__price_range,
       corr(coalesce(CAST(host_total_listings_count AS DOUBLE), 0), coalesce(CAST(rating_range AS DOUBLE), 0)) AS r_host_total_listings_count__rating_range,
       corr(coalesce(CAST(host_total_listings_count AS DOUBLE), 0), coalesce(CAST(superhost AS DOUBLE), 0)) AS r_host_total_listings_count__superhost,
       corr(coalesce(CAST(host_total_listings_count AS DOUBLE), 0), coalesce(CAST(host_verified AS DOUBLE), 0)) AS r_host_total_listings_count__host_verified,
       corr(coalesce(CAST(host_total_listings_count AS DOUBLE), 0), coalesce(CAST(neighbourhood_match AS DOUBLE), 0)) AS r_host_total_listings_count__neighbourhood_match,
       corr(coalesce(CAST(host_total_listings_count AS DOUBLE), 0), coalesce(CAST(non_felony_crimes AS DOUBLE), 0)) AS r_host_total_listings_count__non_felony_crimes,
       corr(coalesce(CAST(host_total_listings_count AS DOUBLE), 0), coalesce(CAST(felony_crimes AS DOUBLE), 0)) AS r_host_total_listings_count__felony_crimes,
       corr(coalesce(CAST(number_of_reviews AS DOUBLE), 0), coalesce(CAST(host_total_listings_count AS DOUBLE), 0)) AS r_number_of_reviews__host_total_listings_count,
       corr(coalesce(CAST(number_of_reviews AS DOUBLE), 0), coalesce(CAST(price_range AS DOUBLE), 0)) AS r_number_of_reviews__price_range,
       corr(coalesce(CAST(number_of_reviews AS DOUBLE), 0), coalesce(CAST(rating_range AS DOUBLE), 0)) AS r_number_of_reviews__rating_range,
       corr(coalesce(CAST(number_of_reviews AS DOUBLE), 0), coalesce(CAST(superhost AS DOUBLE), 0)) AS r_number_of_reviews__superhost,
       corr(coalesce(CAST(number_of_reviews AS DOUBLE), 0), coalesce(CAST(host_verified AS DOUBLE), 0)) AS r_number_of_reviews__host_verified,
       corr(coalesce(CAST(number_of_reviews AS DOUBLE), 0), coalesce(CAST(neighbourhood_match AS DOUBLE), 0)) AS r_number_of_reviews__neighbourhood_match,
       corr(coalesce(CAST(number_of_reviews AS DOUBLE), 0), coalesce(CAST(non_felony_crimes AS DOUBLE), 0)) AS r_number_of_reviews__non_felony_crimes,
       corr(coalesce(CAST(number_of_reviews AS DOUBLE), 0), coalesce(CAST(felony_crimes AS DOUBLE), 0)) AS r_number_of_reviews__felony_crimes,
       corr(coalesce(CAST(price_range AS DOUBLE), 0), coalesce(CAST(host_total_listings_count AS DOUBLE), 0)) AS r_price_range__host_total_listings_count,
       corr(coalesce(CAST(price_range AS DOUBLE), 0), coalesce(CAST(number_of_reviews AS DOUBLE), 0)) AS r_price_range__number_of_reviews,
       corr(coalesce(CAST(price_range AS DOUBLE), 0), coalesce(CAST(rating_range AS DOUBLE), 0)) AS r_price_range__rating_range,
       corr(coalesce(CAST(price_range AS DOUBLE), 0), coalesce(CAST(superhost AS DOUBLE), 0)) AS r_price_range__superhost,
       corr(coalesce(CAST(price_range AS DOUBLE), 0), coalesce(CAST(host_verified AS DOUBLE), 0)) AS r_price_range__host_verified,
       corr(coalesce(CAST(price_range AS DOUBLE), 0), coalesce(CAST(neighbourhood_match AS DOUBLE), 0)) AS r_price_range__neighbourhood_match,
       corr(coalesce(CAST(price_range AS DOUBLE), 0), coalesce(CAST(non_felony_crimes AS DOUBLE), 0)) AS r_price_range__non_felony_crimes,
       corr(coalesce(CAST(price_range AS DOUBLE), 0), coalesce(CAST(felony_crimes AS DOUBLE), 0)) AS r_price_range__felony_crimes,
       corr(coalesce(CAST(rating_range AS DOUBLE), 0), coalesce(CAST(host_total_listings_count AS DOUBLE), 0)) AS r_rating_range__host_total_listings_count,
       corr(coalesce(CAST(rating_range AS DOUBLE), 0), coalesce(CAST(number_of_reviews AS DOUBLE), 0)) AS r_rating_range__number_of_reviews,
       corr(coalesce(CAST(rating_range AS DOUBLE), 0), coalesce(CAST(price_range AS DOUBLE), 0)) AS r_rating_range__price_range,
       corr(coalesce(CAST(rating_range AS DOUBLE), 0), coalesce(CAST(superhost AS DOUBLE), 0)) AS r_rating_range__superhost,
       corr(coalesce(CAST(rating_range AS DOUBLE), 0), coalesce(CAST(host_verified AS DOUBLE), 0)) AS r_rating_range__host_verified,
       corr(coalesce(CAST(rating_range AS DOUBLE), 0), coalesce(CAST(neighbourhood_match AS DOUBLE), 0)) AS r_rating_range__neighbourhood_match,
       corr(coalesce(CAST(rating_range AS DOUBLE), 0), coalesce(CAST(non_felony_crimes AS DOUBLE), 0)) AS r_rating_range__non_felony_crimes,
       corr(coalesce(CAST(rating_range AS DOUBLE), 0), coalesce(CAST(felony_crimes AS DOUBLE), 0)) AS r_rating_range__felony_crimes,
       corr(coalesce(CAST(superhost AS DOUBLE), 0), coalesce(CAST(host_total_listings_count AS DOUBLE), 0)) AS r_superhost__host_total_listings_count,
       corr(coalesce(CAST(superhost AS DOUBLE), 0), coalesce(CAST(number_of_reviews AS DOUBLE), 0)) AS r_superhost__number_of_reviews,
       corr(coalesce(CAST(superhost AS DOUBLE), 0), coalesce(CAST(price_range AS DOUBLE), 0)) AS r_superhost__price_range,
       corr(coalesce(CAST(superhost AS DOUBLE), 0), coalesce(CAST(rating_range AS DOUBLE), 0)) AS r_superhost__rating_range,
       corr(coalesce(CAST(superhost AS DOUBLE), 0), coalesce(CAST(host_verified AS DOUBLE), 0)) AS r_superhost__host_verified,
       corr(coalesce(CAST(superhost AS DOUBLE), 0), coalesce(CAST(neighbourhood_match AS DOUBLE), 0)) AS r_superhost__neighbourhood_match,
       corr(coalesce(CAST(superhost AS DOUBLE), 0), coalesce(CAST(non_felony_crimes AS DOUBLE), 0)) AS r_superhost__non_felony_crimes,
       corr(coalesce(CAST(superhost AS DOUBLE), 0), coalesce(CAST(felony_crimes AS DOUBLE), 0)) AS r_superhost__felony_crimes,
       corr(coalesce(CAST(host_verified AS DOUBLE), 0), coalesce(CAST(host_total_listings_count AS DOUBLE), 0)) AS r_host_verified__host_total_listings_count,
       corr(coalesce(CAST(host_verified AS DOUBLE), 0), coalesce(CAST(number_of_reviews AS DOUBLE), 0)) AS r_host_verified__number_of_reviews,
       corr(coalesce(CAST(host_verified AS DOUBLE), 0), coalesce(CAST(price_range AS DOUBLE), 0)) AS r_host_verified__price_range,
       corr(coalesce(CAST(host_verified AS DOUBLE), 0), coalesce(CAST(rating_range AS DOUBLE), 0)) AS r_host_verified__rating_range,
       corr(coalesce(CAST(host_verified AS DOUBLE), 0), coalesce(CAST(superhost AS DOUBLE), 0)) AS r_host_verified__superhost,
       corr(coalesce(CAST(host_verified AS DOUBLE), 0), coalesce(CAST(neighbourhood_match AS DOUBLE), 0)) AS r_host_verified__neighbourhood_match,
       corr(coalesce(CAST(host_verified AS DOUBLE), 0), coalesce(CAST(non_felony_crimes AS DOUBLE), 0)) AS r_host_verified__non_felony_crimes,
       corr(coalesce(CAST(host_verified AS DOUBLE), 0), coalesce(CAST(felony_crimes AS DOUBLE), 0)) AS r_host_verified__felony_crimes,
       corr(coalesce(CAST(neighbourhood_match AS DOUBLE), 0), coalesce(CAST(host_total_listings_count AS DOUBLE), 0)) AS r_neighbourhood_match__host_total_listings_count,
       corr(coalesce(CAST(neighbourhood_match AS DOUBLE), 0), coalesce(CAST(number_of_reviews AS DOUBLE), 0)) AS r_neighbourhood_match__number_of_reviews,
       corr(coalesce(CAST(neighbourhood_match AS DOUBLE), 0), coalesce(CAST(price_range AS DOUBLE), 0)) AS r_neighbourhood_match__price_range,
       corr(coalesce(CAST(neighbourhood_match AS DOUBLE), 0), coalesce(CAST(rating_range AS DOUBLE), 0)) AS r_neighbourhood_match__rating_range,
       corr(coalesce(CAST(neighbourhood_match AS DOUBLE), 0), coalesce(CAST(superhost AS DOUBLE), 0)) AS r_neighbourhood_match__superhost,
       corr(coalesce(CAST(neighbourhood_match AS DOUBLE), 0), coalesce(CAST(host_verified AS DOUBLE), 0)) AS r_neighbourhood_match__host_verified,
       corr(coalesce(CAST(neighbourhood_match AS DOUBLE), 0), coalesce(CAST(non_felony_crimes AS DOUBLE), 0)) AS r_neighbourhood_match__non_felony_crimes,
       corr(coalesce(CAST(neighbourhood_match AS DOUBLE), 0), coalesce(CAST(felony_crimes AS DOUBLE), 0)) AS r_neighbourhood_match__felony_crimes,
       corr(coalesce(CAST(non_felony_crimes AS DOUBLE), 0), coalesce(CAST(host_total_listings_count AS DOUBLE), 0)) AS r_non_felony_crimes__host_total_listings_count,
       corr(coalesce(CAST(non_felony_crimes AS DOUBLE), 0), coalesce(CAST(number_of_reviews AS DOUBLE), 0)) AS r_non_felony_crimes__number_of_reviews,
       corr(coalesce(CAST(non_felony_crimes AS DOUBLE), 0), coalesce(CAST(price_range AS DOUBLE), 0)) AS r_non_felony_crimes__price_range,
       corr(coalesce(CAST(non_felony_crimes AS DOUBLE), 0), coalesce(CAST(rating_range AS DOUBLE), 0)) AS r_non_felony_crimes__rating_range,
       corr(coalesce(CAST(non_felony_crimes AS DOUBLE), 0), coalesce(CAST(superhost AS DOUBLE), 0)) AS r_non_felony_crimes__superhost,
       corr(coalesce(CAST(non_felony_crimes AS DOUBLE), 0), coalesce(CAST(host_verified AS DOUBLE), 0)) AS r_non_felony_crimes__host_verified,
       corr(coalesce(CAST(non_felony_crimes AS DOUBLE), 0), coalesce(CAST(neighbourhood_match AS DOUBLE), 0)) AS r_non_felony_crimes__neighbourhood_match,
       corr(coalesce(CAST(non_felony_crimes AS DOUBLE), 0), coalesce(CAST(felony_crimes AS DOUBLE), 0)) AS r_non_felony_crimes__felony_crimes,
       corr(coalesce(CAST(felony_crimes AS DOUBLE), 0), coalesce(CAST(host_total_listings_count AS DOUBLE), 0)) AS r_felony_crimes__host_total_listings_count,
       corr(coalesce(CAST(felony_crimes AS DOUBLE), 0), coalesce(CAST(number_of_reviews AS DOUBLE), 0)) AS r_felony_crimes__number_of_reviews,
       corr(coalesce(CAST(felony_crimes AS DOUBLE), 0), coalesce(CAST(price_range AS DOUBLE), 0)) AS r_felony_crimes__price_range,
       corr(coalesce(CAST(felony_crimes AS DOUBLE), 0), coalesce(CAST(rating_range AS DOUBLE), 0)) AS r_felony_crimes__rating_range,
       corr(coalesce(CAST(felony_crimes AS DOUBLE), 0), coalesce(CAST(superhost AS DOUBLE), 0)) AS r_felony_crimes__superhost,
       corr(coalesce(CAST(felony_crimes AS DOUBLE), 0), coalesce(CAST(host_verified AS DOUBLE), 0)) AS r_felony_crimes__host_verified,
       corr(coalesce(CAST(felony_crimes AS DOUBLE), 0), coalesce(CAST(neighbourhood_match AS DOUBLE), 0)) AS r_felony_crimes__neighbourhood_match,
       corr(coalesce(CAST(felony_crimes AS DOUBLE), 0), coalesce(CAST(non_felony_crimes AS DOUBLE), 0)) AS r_felony_crimes__non_felony_crimes
  FROM joined),
cells AS (
SELECT 'host_total_listings_count' AS col_a, 'host_total_listings_count' AS col_b, CAST(CASE WHEN sd_host_total_listings_count > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_total_listings_count' AS col_a, 'number_of_reviews' AS col_b, CAST(CASE WHEN sd_host_total_listings_count > 0 AND sd_number_of_reviews > 0 THEN r_host_total_listings_count__number_of_reviews END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_total_listings_count' AS col_a, 'price_range' AS col_b, CAST(CASE WHEN sd_host_total_listings_count > 0 AND sd_price_range > 0 THEN r_host_total_listings_count__price_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_total_listings_count' AS col_a, 'rating_range' AS col_b, CAST(CASE WHEN sd_host_total_listings_count > 0 AND sd_rating_range > 0 THEN r_host_total_listings_count__rating_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_total_listings_count' AS col_a, 'superhost' AS col_b, CAST(CASE WHEN sd_host_total_listings_count > 0 AND sd_superhost > 0 THEN r_host_total_listings_count__superhost END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_total_listings_count' AS col_a, 'host_verified' AS col_b, CAST(CASE WHEN sd_host_total_listings_count > 0 AND sd_host_verified > 0 THEN r_host_total_listings_count__host_verified END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_total_listings_count' AS col_a, 'neighbourhood_match' AS col_b, CAST(CASE WHEN sd_host_total_listings_count > 0 AND sd_neighbourhood_match > 0 THEN r_host_total_listings_count__neighbourhood_match END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_total_listings_count' AS col_a, 'non_felony_crimes' AS col_b, CAST(CASE WHEN sd_host_total_listings_count > 0 AND sd_non_felony_crimes > 0 THEN r_host_total_listings_count__non_felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_total_listings_count' AS col_a, 'felony_crimes' AS col_b, CAST(CASE WHEN sd_host_total_listings_count > 0 AND sd_felony_crimes > 0 THEN r_host_total_listings_count__felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'number_of_reviews' AS col_a, 'host_total_listings_count' AS col_b, CAST(CASE WHEN sd_number_of_reviews > 0 AND sd_host_total_listings_count > 0 THEN r_number_of_reviews__host_total_listings_count END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'number_of_reviews' AS col_a, 'number_of_reviews' AS col_b, CAST(CASE WHEN sd_number_of_reviews > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'number_of_reviews' AS col_a, 'price_range' AS col_b, CAST(CASE WHEN sd_number_of_reviews > 0 AND sd_price_range > 0 THEN r_number_of_reviews__price_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'number_of_reviews' AS col_a, 'rating_range' AS col_b, CAST(CASE WHEN sd_number_of_reviews > 0 AND sd_rating_range > 0 THEN r_number_of_reviews__rating_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'number_of_reviews' AS col_a, 'superhost' AS col_b, CAST(CASE WHEN sd_number_of_reviews > 0 AND sd_superhost > 0 THEN r_number_of_reviews__superhost END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'number_of_reviews' AS col_a, 'host_verified' AS col_b, CAST(CASE WHEN sd_number_of_reviews > 0 AND sd_host_verified > 0 THEN r_number_of_reviews__host_verified END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'number_of_reviews' AS col_a, 'neighbourhood_match' AS col_b, CAST(CASE WHEN sd_number_of_reviews > 0 AND sd_neighbourhood_match > 0 THEN r_number_of_reviews__neighbourhood_match END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'number_of_reviews' AS col_a, 'non_felony_crimes' AS col_b, CAST(CASE WHEN sd_number_of_reviews > 0 AND sd_non_felony_crimes > 0 THEN r_number_of_reviews__non_felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'number_of_reviews' AS col_a, 'felony_crimes' AS col_b, CAST(CASE WHEN sd_number_of_reviews > 0 AND sd_felony_crimes > 0 THEN r_number_of_reviews__felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'price_range' AS col_a, 'host_total_listings_count' AS col_b, CAST(CASE WHEN sd_price_range > 0 AND sd_host_total_listings_count > 0 THEN r_price_range__host_total_listings_count END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'price_range' AS col_a, 'number_of_reviews' AS col_b, CAST(CASE WHEN sd_price_range > 0 AND sd_number_of_reviews > 0 THEN r_price_range__number_of_reviews END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'price_range' AS col_a, 'price_range' AS col_b, CAST(CASE WHEN sd_price_range > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'price_range' AS col_a, 'rating_range' AS col_b, CAST(CASE WHEN sd_price_range > 0 AND sd_rating_range > 0 THEN r_price_range__rating_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'price_range' AS col_a, 'superhost' AS col_b, CAST(CASE WHEN sd_price_range > 0 AND sd_superhost > 0 THEN r_price_range__superhost END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'price_range' AS col_a, 'host_verified' AS col_b, CAST(CASE WHEN sd_price_range > 0 AND sd_host_verified > 0 THEN r_price_range__host_verified END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'price_range' AS col_a, 'neighbourhood_match' AS col_b, CAST(CASE WHEN sd_price_range > 0 AND sd_neighbourhood_match > 0 THEN r_price_range__neighbourhood_match END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'price_range' AS col_a, 'non_felony_crimes' AS col_b, CAST(CASE WHEN sd_price_range > 0 AND sd_non_felony_crimes > 0 THEN r_price_range__non_felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'price_range' AS col_a, 'felony_crimes' AS col_b, CAST(CASE WHEN sd_price_range > 0 AND sd_felony_crimes > 0 THEN r_price_range__felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'rating_range' AS col_a, 'host_total_listings_count' AS col_b, CAST(CASE WHEN sd_rating_range > 0 AND sd_host_total_listings_count > 0 THEN r_rating_range__host_total_listings_count END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'rating_range' AS col_a, 'number_of_reviews' AS col_b, CAST(CASE WHEN sd_rating_range > 0 AND sd_number_of_reviews > 0 THEN r_rating_range__number_of_reviews END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'rating_range' AS col_a, 'price_range' AS col_b, CAST(CASE WHEN sd_rating_range > 0 AND sd_price_range > 0 THEN r_rating_range__price_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'rating_range' AS col_a, 'rating_range' AS col_b, CAST(CASE WHEN sd_rating_range > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'rating_range' AS col_a, 'superhost' AS col_b, CAST(CASE WHEN sd_rating_range > 0 AND sd_superhost > 0 THEN r_rating_range__superhost END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'rating_range' AS col_a, 'host_verified' AS col_b, CAST(CASE WHEN sd_rating_range > 0 AND sd_host_verified > 0 THEN r_rating_range__host_verified END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'rating_range' AS col_a, 'neighbourhood_match' AS col_b, CAST(CASE WHEN sd_rating_range > 0 AND sd_neighbourhood_match > 0 THEN r_rating_range__neighbourhood_match END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'rating_range' AS col_a, 'non_felony_crimes' AS col_b, CAST(CASE WHEN sd_rating_range > 0 AND sd_non_felony_crimes > 0 THEN r_rating_range__non_felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'rating_range' AS col_a, 'felony_crimes' AS col_b, CAST(CASE WHEN sd_rating_range > 0 AND sd_felony_crimes > 0 THEN r_rating_range__felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'superhost' AS col_a, 'host_total_listings_count' AS col_b, CAST(CASE WHEN sd_superhost > 0 AND sd_host_total_listings_count > 0 THEN r_superhost__host_total_listings_count END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'superhost' AS col_a, 'number_of_reviews' AS col_b, CAST(CASE WHEN sd_superhost > 0 AND sd_number_of_reviews > 0 THEN r_superhost__number_of_reviews END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'superhost' AS col_a, 'price_range' AS col_b, CAST(CASE WHEN sd_superhost > 0 AND sd_price_range > 0 THEN r_superhost__price_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'superhost' AS col_a, 'rating_range' AS col_b, CAST(CASE WHEN sd_superhost > 0 AND sd_rating_range > 0 THEN r_superhost__rating_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'superhost' AS col_a, 'superhost' AS col_b, CAST(CASE WHEN sd_superhost > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'superhost' AS col_a, 'host_verified' AS col_b, CAST(CASE WHEN sd_superhost > 0 AND sd_host_verified > 0 THEN r_superhost__host_verified END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'superhost' AS col_a, 'neighbourhood_match' AS col_b, CAST(CASE WHEN sd_superhost > 0 AND sd_neighbourhood_match > 0 THEN r_superhost__neighbourhood_match END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'superhost' AS col_a, 'non_felony_crimes' AS col_b, CAST(CASE WHEN sd_superhost > 0 AND sd_non_felony_crimes > 0 THEN r_superhost__non_felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'superhost' AS col_a, 'felony_crimes' AS col_b, CAST(CASE WHEN sd_superhost > 0 AND sd_felony_crimes > 0 THEN r_superhost__felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_verified' AS col_a, 'host_total_listings_count' AS col_b, CAST(CASE WHEN sd_host_verified > 0 AND sd_host_total_listings_count > 0 THEN r_host_verified__host_total_listings_count END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_verified' AS col_a, 'number_of_reviews' AS col_b, CAST(CASE WHEN sd_host_verified > 0 AND sd_number_of_reviews > 0 THEN r_host_verified__number_of_reviews END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_verified' AS col_a, 'price_range' AS col_b, CAST(CASE WHEN sd_host_verified > 0 AND sd_price_range > 0 THEN r_host_verified__price_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_verified' AS col_a, 'rating_range' AS col_b, CAST(CASE WHEN sd_host_verified > 0 AND sd_rating_range > 0 THEN r_host_verified__rating_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_verified' AS col_a, 'superhost' AS col_b, CAST(CASE WHEN sd_host_verified > 0 AND sd_superhost > 0 THEN r_host_verified__superhost END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_verified' AS col_a, 'host_verified' AS col_b, CAST(CASE WHEN sd_host_verified > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_verified' AS col_a, 'neighbourhood_match' AS col_b, CAST(CASE WHEN sd_host_verified > 0 AND sd_neighbourhood_match > 0 THEN r_host_verified__neighbourhood_match END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_verified' AS col_a, 'non_felony_crimes' AS col_b, CAST(CASE WHEN sd_host_verified > 0 AND sd_non_felony_crimes > 0 THEN r_host_verified__non_felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'host_verified' AS col_a, 'felony_crimes' AS col_b, CAST(CASE WHEN sd_host_verified > 0 AND sd_felony_crimes > 0 THEN r_host_verified__felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'neighbourhood_match' AS col_a, 'host_total_listings_count' AS col_b, CAST(CASE WHEN sd_neighbourhood_match > 0 AND sd_host_total_listings_count > 0 THEN r_neighbourhood_match__host_total_listings_count END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'neighbourhood_match' AS col_a, 'number_of_reviews' AS col_b, CAST(CASE WHEN sd_neighbourhood_match > 0 AND sd_number_of_reviews > 0 THEN r_neighbourhood_match__number_of_reviews END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'neighbourhood_match' AS col_a, 'price_range' AS col_b, CAST(CASE WHEN sd_neighbourhood_match > 0 AND sd_price_range > 0 THEN r_neighbourhood_match__price_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'neighbourhood_match' AS col_a, 'rating_range' AS col_b, CAST(CASE WHEN sd_neighbourhood_match > 0 AND sd_rating_range > 0 THEN r_neighbourhood_match__rating_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'neighbourhood_match' AS col_a, 'superhost' AS col_b, CAST(CASE WHEN sd_neighbourhood_match > 0 AND sd_superhost > 0 THEN r_neighbourhood_match__superhost END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'neighbourhood_match' AS col_a, 'host_verified' AS col_b, CAST(CASE WHEN sd_neighbourhood_match > 0 AND sd_host_verified > 0 THEN r_neighbourhood_match__host_verified END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'neighbourhood_match' AS col_a, 'neighbourhood_match' AS col_b, CAST(CASE WHEN sd_neighbourhood_match > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'neighbourhood_match' AS col_a, 'non_felony_crimes' AS col_b, CAST(CASE WHEN sd_neighbourhood_match > 0 AND sd_non_felony_crimes > 0 THEN r_neighbourhood_match__non_felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'neighbourhood_match' AS col_a, 'felony_crimes' AS col_b, CAST(CASE WHEN sd_neighbourhood_match > 0 AND sd_felony_crimes > 0 THEN r_neighbourhood_match__felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'non_felony_crimes' AS col_a, 'host_total_listings_count' AS col_b, CAST(CASE WHEN sd_non_felony_crimes > 0 AND sd_host_total_listings_count > 0 THEN r_non_felony_crimes__host_total_listings_count END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'non_felony_crimes' AS col_a, 'number_of_reviews' AS col_b, CAST(CASE WHEN sd_non_felony_crimes > 0 AND sd_number_of_reviews > 0 THEN r_non_felony_crimes__number_of_reviews END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'non_felony_crimes' AS col_a, 'price_range' AS col_b, CAST(CASE WHEN sd_non_felony_crimes > 0 AND sd_price_range > 0 THEN r_non_felony_crimes__price_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'non_felony_crimes' AS col_a, 'rating_range' AS col_b, CAST(CASE WHEN sd_non_felony_crimes > 0 AND sd_rating_range > 0 THEN r_non_felony_crimes__rating_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'non_felony_crimes' AS col_a, 'superhost' AS col_b, CAST(CASE WHEN sd_non_felony_crimes > 0 AND sd_superhost > 0 THEN r_non_felony_crimes__superhost END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'non_felony_crimes' AS col_a, 'host_verified' AS col_b, CAST(CASE WHEN sd_non_felony_crimes > 0 AND sd_host_verified > 0 THEN r_non_felony_crimes__host_verified END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'non_felony_crimes' AS col_a, 'neighbourhood_match' AS col_b, CAST(CASE WHEN sd_non_felony_crimes > 0 AND sd_neighbourhood_match > 0 THEN r_non_felony_crimes__neighbourhood_match END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'non_felony_crimes' AS col_a, 'non_felony_crimes' AS col_b, CAST(CASE WHEN sd_non_felony_crimes > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'non_felony_crimes' AS col_a, 'felony_crimes' AS col_b, CAST(CASE WHEN sd_non_felony_crimes > 0 AND sd_felony_crimes > 0 THEN r_non_felony_crimes__felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'felony_crimes' AS col_a, 'host_total_listings_count' AS col_b, CAST(CASE WHEN sd_felony_crimes > 0 AND sd_host_total_listings_count > 0 THEN r_felony_crimes__host_total_listings_count END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'felony_crimes' AS col_a, 'number_of_reviews' AS col_b, CAST(CASE WHEN sd_felony_crimes > 0 AND sd_number_of_reviews > 0 THEN r_felony_crimes__number_of_reviews END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'felony_crimes' AS col_a, 'price_range' AS col_b, CAST(CASE WHEN sd_felony_crimes > 0 AND sd_price_range > 0 THEN r_felony_crimes__price_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'felony_crimes' AS col_a, 'rating_range' AS col_b, CAST(CASE WHEN sd_felony_crimes > 0 AND sd_rating_range > 0 THEN r_felony_crimes__rating_range END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'felony_crimes' AS col_a, 'superhost' AS col_b, CAST(CASE WHEN sd_felony_crimes > 0 AND sd_superhost > 0 THEN r_felony_crimes__superhost END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'felony_crimes' AS col_a, 'host_verified' AS col_b, CAST(CASE WHEN sd_felony_crimes > 0 AND sd_host_verified > 0 THEN r_felony_crimes__host_verified END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'felony_crimes' AS col_a, 'neighbourhood_match' AS col_b, CAST(CASE WHEN sd_felony_crimes > 0 AND sd_neighbourhood_match > 0 THEN r_felony_crimes__neighbourhood_match END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'felony_crimes' AS col_a, 'non_felony_crimes' AS col_b, CAST(CASE WHEN sd_felony_crimes > 0 AND sd_non_felony_crimes > 0 THEN r_felony_crimes__non_felony_crimes END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'felony_crimes' AS col_a, 'felony_crimes' AS col_b, CAST(CASE WHEN sd_felony_crimes > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
)
SELECT * FROM cells

-- crime_by_price_from_raw: DuckDB statement of the query's result over the raw tables.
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
SELECT price_range, CAST((coalesce(sum(felony_crimes), 0) + coalesce(sum(non_felony_crimes), 0)) AS DOUBLE) / count(*) AS mean_total_crimes FROM joined GROUP BY price_range
ORDER BY 1

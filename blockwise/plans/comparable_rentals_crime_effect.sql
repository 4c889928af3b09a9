-- comparable_rentals_crime_effect: DuckDB statement of the query's result over the raw tables.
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
rentals AS (
    SELECT * FROM (
        SELECT id, neighbourhood_group_cleansed AS a, room_type AS b, accommodates AS c, longitude, latitude,
               TRY_CAST(trunc(TRY_CAST(replace(price, '$', '') AS DOUBLE) / 10) AS INTEGER) * 10 AS price_range,
               round(floor(review_scores_rating / CAST(0.05 AS DOUBLE)) * CAST(0.05 AS DOUBLE), 2) AS rating_range
        FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
    ) WHERE price_range IS NOT NULL AND rating_range IS NOT NULL
),
near AS (
    SELECT r.id, count(*) AS x FROM rentals r JOIN clean_complaints c
      ON 2 * 6371000 * asin(sqrt(sin(radians(c.latitude - r.latitude) / 2) ** 2
         + cos(radians(r.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - r.longitude) / 2) ** 2)) <= 500
    GROUP BY r.id
),
measures AS (
    SELECT a, b, c, coalesce(x, 0) AS x, unnest([{'m': 'price_range', 'y': CAST(price_range AS DOUBLE)}, {'m': 'rating_range', 'y': rating_range}]) AS o
    FROM rentals LEFT JOIN near USING (id)
),
within AS (
    SELECT o.m AS measure, dense_rank() OVER (PARTITION BY o.m ORDER BY a, b, c) AS g,
           x - avg(x) OVER (PARTITION BY o.m, a, b, c) AS x, o.y - avg(o.y) OVER (PARTITION BY o.m, a, b, c) AS y
    FROM measures
),
sums AS (
    SELECT measure, count(*) AS rentals, max(g) AS groups, sum(x * y) AS xy, nullif(sum(x * x), 0) AS xx, sum(y * y) AS yy FROM within GROUP BY measure
)
SELECT measure, rentals, groups, xy / xx AS effect,
       CASE WHEN rentals - groups >= 2 THEN sqrt((yy - xy * xy / xx) / ((rentals - groups - 1) * xx)) END AS std_error
FROM sums

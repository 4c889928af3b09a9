-- zone_rental_crime: DuckDB statement of the query's result over the raw tables.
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
lpts AS (
    SELECT longitude AS x, latitude AS y,
           CAST(TRY_CAST(trunc(TRY_CAST(replace(price, '$', '') AS DOUBLE) / 10) AS INTEGER) * 10 AS INTEGER) AS price_range,
           CAST(round(floor(review_scores_rating / CAST(0.05 AS DOUBLE)) * CAST(0.05 AS DOUBLE), 2) AS DOUBLE) AS rating_range,
           CAST(NULL AS INTEGER) AS binary_col, 'l' AS kind
    FROM listings
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
),
pts AS MATERIALIZED (
    SELECT row_number() OVER () AS pid, * FROM (
        SELECT * FROM lpts WHERE price_range IS NOT NULL AND rating_range IS NOT NULL
        UNION ALL
        SELECT longitude, latitude, NULL, NULL, binary_col, 'c' FROM clean_complaints
    )
),
ring_rows AS (
    SELECT zone_id, ntaname, unnest(rings) AS ring FROM zones
),
edge_idx AS (
    SELECT zone_id, ntaname, ring, unnest(range(1, len(ring) + 1)) AS i FROM ring_rows WHERE len(ring) >= 2
),
edges AS (
    SELECT zone_id, ntaname, ring[i].x AS x1, ring[i].y AS y1,
           ring[i % len(ring) + 1].x AS x2, ring[i % len(ring) + 1].y AS y2
    FROM edge_idx
),
boxes AS (
    SELECT zone_id, ntaname, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
           min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
    FROM edges GROUP BY zone_id, ntaname
),
cand AS (
    SELECT p.pid, b.zone_id, b.ntaname FROM pts p JOIN boxes b
      ON p.x BETWEEN b.xmin AND b.xmax AND p.y BETWEEN b.ymin AND b.ymax
),
verdicts AS (
    SELECT c.pid, c.zone_id, c.ntaname,
           count(*) FILTER (WHERE ((e.y1 > p.y) <> (e.y2 > p.y))
                AND (((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) > 0) = (e.y2 > e.y1))) AS crossings,
           bool_or(abs((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1)) <= 1e-10 * (abs(e.x2 - e.x1) + abs(e.y2 - e.y1))
                AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM cand c JOIN pts p ON c.pid = p.pid JOIN edges e ON e.zone_id = c.zone_id
    GROUP BY c.pid, c.zone_id, c.ntaname
),
inside AS (
    SELECT pid, zone_id, ntaname FROM verdicts WHERE NOT on_edge AND crossings % 2 = 1
),
hits AS (SELECT i.zone_id, p.* FROM inside i JOIN pts p ON i.pid = p.pid),
l AS (SELECT zone_id, count(*) AS listing_rows, CAST(avg(price_range) AS DOUBLE) AS mean_price_range,
             CAST(avg(CAST(rating_range AS DECIMAL(38,10))) AS DOUBLE) AS mean_rating_range FROM hits WHERE kind = 'l' GROUP BY zone_id),
c AS (SELECT zone_id, count(*) AS crime_count, count(*) FILTER (WHERE binary_col = 1) AS felony_count
      FROM hits WHERE kind = 'c' GROUP BY zone_id)
SELECT l.zone_id, l.listing_rows, l.mean_price_range, l.mean_rating_range,
       CAST(coalesce(c.crime_count, 0) AS BIGINT) AS crime_count, CAST(coalesce(c.felony_count, 0) AS BIGINT) AS felony_count
FROM l LEFT JOIN c ON l.zone_id = c.zone_id

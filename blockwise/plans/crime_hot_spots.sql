-- crime_hot_spots: DuckDB statement of the query's result over the raw tables.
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
pts AS MATERIALIZED (
    SELECT row_number() OVER () AS pid, longitude AS x, latitude AS y, binary_col, cmplnt_fr_dt FROM clean_complaints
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
counts AS (
    SELECT z.zone_id, count(i.pid) AS crime_count FROM zones z LEFT JOIN inside i ON i.zone_id = z.zone_id GROUP BY z.zone_id
),
borders AS (
    SELECT DISTINCT zone_id, least({'x': x1, 'y': y1}, {'x': x2, 'y': y2}) AS a, greatest({'x': x1, 'y': y1}, {'x': x2, 'y': y2}) AS b
    FROM edges WHERE x1 <> x2 OR y1 <> y2
),
pairs AS (
    SELECT DISTINCT l.zone_id, r.zone_id AS neighbour FROM borders l JOIN borders r ON l.a = r.a AND l.b = r.b AND l.zone_id <> r.zone_id
),
local AS (
    SELECT c.zone_id, count(p.neighbour) AS neighbours, any_value(c.crime_count) AS crime_count,
           CAST(any_value(c.crime_count) + coalesce(sum(o.crime_count), 0) AS BIGINT) AS local_count
    FROM counts c LEFT JOIN pairs p ON p.zone_id = c.zone_id LEFT JOIN counts o ON o.zone_id = p.neighbour GROUP BY c.zone_id
),
totals AS (
    SELECT CAST(count(*) AS DOUBLE) AS n, CAST(sum(crime_count) AS DOUBLE) AS t, CAST(sum(crime_count * crime_count) AS DOUBLE) AS q FROM counts
),
spreads AS (
    SELECT *, neighbours + 1 AS k, CASE WHEN n > 1 THEN (n * q - t * t) * (neighbours + 1) * (n - neighbours - 1) / (n - 1) END AS spread FROM local, totals
)
SELECT zone_id, CAST(neighbours AS INTEGER) AS neighbours, crime_count, local_count,
       CASE WHEN spread > 0 THEN (n * local_count - k * t) / sqrt(spread) END AS z_score
FROM spreads

-- complaint_zones: DuckDB statement of the query's result over the raw tables.
WITH pts AS MATERIALIZED (
    SELECT row_number() OVER () AS pid, cmplnt_num, longitude AS x, latitude AS y FROM complaints
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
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
)
SELECT p.cmplnt_num, i.zone_id FROM inside i JOIN pts p ON i.pid = p.pid

-- zone_bounds: DuckDB statement of the query's result over the raw tables.
WITH p AS (SELECT zone_id, ntaname, unnest(flatten(rings)) AS pt FROM zones)
SELECT z.zone_id, z.ntaname, CAST(len(z.rings) AS INTEGER) AS ring_count, CAST(len(flatten(z.rings)) AS INTEGER) AS vertex_count,
       b.xmin, b.xmax, b.ymin, b.ymax
FROM zones z JOIN (SELECT zone_id, min(pt.x) AS xmin, max(pt.x) AS xmax, min(pt.y) AS ymin, max(pt.y) AS ymax FROM p GROUP BY zone_id) b
  ON z.zone_id = b.zone_id

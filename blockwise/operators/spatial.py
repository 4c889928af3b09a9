"""Point-in-polygon join on plain DataFrames.

Spark has no containment predicate, and a bare theta join would plan a
nested loop of every point against every polygon.  Instead the plane is cut
into square grid cells:

1. Each zone becomes a list of edges (over all its rings) and a bounding box.
2. Each zone is repeated over the grid cells its box touches, and for every
   (zone, cell) only the edges that a point of that cell can touch or cross
   with a ray towards +x are kept: edges overlapping the cell's row band and
   reaching at least its left side.
3. The pieces are grouped per cell into a small index: one row per cell with
   its candidate zones.
4. Each point computes its cell and equi-joins the index.  The index is
   broadcast when an upper bound of its size (computed from the zones'
   boxes in one small job) fits, so the point side - the big one - is never
   shuffled; otherwise the join is an ordinary shuffle join on the cell key.
5. Ray casting with higher-order array functions decides each candidate:
   a point is strictly inside when its ray crosses an odd number of edges of
   all the zone's rings together (holes and separate parts count) and it
   lies on no edge or vertex.

Everything runs in the JVM; no Python function sees a row.  Coordinates are
treated as planar numbers (x = longitude, y = latitude).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.runtime import DEFAULT_BROADCAST_BYTES, measured_once

# Default grid cell: 1/64 of a degree.  A power of two keeps the division
# exact, so a point's cell never depends on rounding.
DEFAULT_CELL_SIZE = 1.0 / 64

# A zone whose box spans more cells than this, or up to twice as many, gets larger cells.
MAX_CELLS_ACROSS = 32

# A point closer than this (in coordinate units) to an edge line, within the
# edge's extent, is judged to be on the edge.
EDGE_TOLERANCE = 1e-10

STATUS_INSIDE = "inside"
STATUS_BOUNDARY = "boundary"
STATUS_OUTSIDE = "outside"


def zone_edges(zones: DataFrame, rings_col: str = "rings") -> Column:
    """All edges of all rings as ``array<struct<x1, y1, x2, y2>>``.

    Each vertex connects to the next and the last to the first, so an
    unclosed ring is closed; for a closed ring that adds a zero-length edge,
    which neither counts as a crossing nor widens the boundary.
    """
    rings = F.filter(F.col(rings_col), lambda r: F.size(r) >= 2)

    def ring_edges(r: Column) -> Column:
        n = F.size(r)
        return F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(
                F.get(r, i)["x"].alias("x1"),
                F.get(r, i)["y"].alias("y1"),
                F.get(r, F.pmod(i + 1, n))["x"].alias("x2"),
                F.get(r, F.pmod(i + 1, n))["y"].alias("y2"),
            ),
        )

    return F.flatten(F.transform(rings, ring_edges))


def zone_geometry(
    zones: DataFrame,
    id_col: str = "zone_id",
    rings_col: str = "rings",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per zone: id, kept attributes, edge list and bounding box."""
    pts = F.flatten(F.col(rings_col))
    return zones.select(
        F.col(id_col),
        *[F.col(c) for c in keep],
        zone_edges(zones, rings_col).alias("edges"),
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("xmin"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("xmax"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("ymin"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("ymax"),
    ).filter(F.size("edges") > 0)


def _cell(v: Column, cell_size: float) -> Column:
    return F.floor(v / F.lit(cell_size))


@dataclass(frozen=True)
class GridPlan:
    """Cell sizes of a zone grid and upper bounds on its index size."""

    cell_size: float
    max_pairs: float
    max_bytes: float
    sizes: tuple[float, ...]


# Bytes per (zone, cell) candidate without edges, and per stored edge; both
# generous, so the bounds stay upper bounds.
_PAIR_BYTES = 96
_EDGE_BYTES = 40


def grid_plan(
    zones: DataFrame,
    cell_size: float | None = None,
    rings_col: str = "rings",
    per_zone: int = 2,
) -> GridPlan:
    """Choose the cell sizes and bound the index size, in two small jobs over the zones.

    Without ``cell_size`` the cell is about 1/``per_zone`` of the median
    zone's larger box side, snapped down to a power of two so cell
    arithmetic stays exact.  Zones far larger than that get larger cells of
    their own, so one huge zone does not fill the index.  A zone with box ``w x h`` and ``e`` vertices
    covers at most ``(w/c + 2)(h/c + 2)`` cells and keeps at most ``e`` edges
    in each, so sums over the zones bound the index's rows and bytes
    without building it.  Measured once per session and zone-file state.
    """
    return measured_once(
        zones,
        f"grid_plan:{cell_size}:{rings_col}:{per_zone}",
        lambda z: _measure_grid(z, cell_size, rings_col, per_zone),
    )


def _zone_cell_size(points: Column, smallest: float) -> Column:
    """Cell size for one zone: the smallest one, or larger if its box would span too many cells."""
    xs, ys = F.transform(points, lambda p: p["x"]), F.transform(points, lambda p: p["y"])
    extent = F.greatest(F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys))
    # an extent of zero has no logarithm; greatest skips the null
    own = F.pow(F.lit(2.0), F.floor(F.log2(extent / F.lit(float(MAX_CELLS_ACROSS)))))
    return F.greatest(F.lit(float(smallest)), own)


def _measure_grid(zones: DataFrame, cell_size: float | None, rings_col: str, per_zone: int) -> GridPlan:
    pts = F.flatten(F.col(rings_col))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    w, h = F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys)
    filled = zones.filter(F.size(pts) > 0)
    size = cell_size
    if not size:
        median = filled.agg(F.percentile_approx(F.greatest(w, h), 0.5)).collect()[0][0]
        if not median or median <= 0 or math.isnan(median):
            size = DEFAULT_CELL_SIZE
        else:
            size = 2.0 ** math.floor(math.log2(median / per_zone))
    c = F.col("c")
    cells = (F.col("w") / c + 2) * (F.col("h") / c + 2)
    # one row per cell size in use, all powers of two but the smallest
    rows = (
        filled.select(w.alias("w"), h.alias("h"), F.size(pts).alias("e"), _zone_cell_size(pts, size).alias("c"))
        .groupBy("c")
        .agg(F.sum(cells).alias("pairs"), F.sum(cells * F.col("e")).alias("edges"))
        .collect()
    )
    pairs = sum(r["pairs"] for r in rows)
    edges = sum(r["edges"] for r in rows)
    sizes = tuple(sorted(r["c"] for r in rows)) or (size,)
    return GridPlan(size, pairs, pairs * _PAIR_BYTES + edges * _EDGE_BYTES, sizes)


def cell_index(
    zones: DataFrame,
    cell_size: float = DEFAULT_CELL_SIZE,
    id_col: str = "zone_id",
    rings_col: str = "rings",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Grid index of the zones: ``cx, cy, cands``.

    Every (zone, cell) pair whose box overlap is real is classified once:

    * no edge of the zone comes near the cell, and the cell's centre is
      inside: every point of the cell is strictly inside (``full``);
    * no edge comes near the cell and the centre is outside: the pair is
      dropped, as no point of the cell can be in the zone;
    * otherwise the pair keeps the zone's box and the edges a point of the
      cell can touch or cross with a ray towards +x (edges overlapping the
      cell's row band and reaching its left side).

    ``cands`` holds per cell the surviving zones as
    ``struct<zone_id, <keep...>, full, xmin, xmax, ymin, ymax, edges>``.
    """
    geo = zone_geometry(zones, id_col, rings_col, keep)
    per_cell = (
        geo.withColumn("cx", F.explode(F.sequence(_cell(F.col("xmin"), cell_size), _cell(F.col("xmax"), cell_size))))
        .withColumn("cy", F.explode(F.sequence(_cell(F.col("ymin"), cell_size), _cell(F.col("ymax"), cell_size))))
    )
    pad = cell_size * 1e-6
    xlo = F.col("cx") * F.lit(cell_size) - F.lit(pad)
    xhi = (F.col("cx") + 1) * F.lit(cell_size) + F.lit(pad)
    ylo = F.col("cy") * F.lit(cell_size) - F.lit(pad)
    yhi = (F.col("cy") + 1) * F.lit(cell_size) + F.lit(pad)
    near = F.exists(
        F.col("edges"),
        lambda e: (F.greatest(e["x1"], e["x2"]) >= xlo)
        & (F.least(e["x1"], e["x2"]) <= xhi)
        & (F.greatest(e["y1"], e["y2"]) >= ylo)
        & (F.least(e["y1"], e["y2"]) <= yhi),
    )
    cx = (F.col("cx") + F.lit(0.5)) * F.lit(cell_size)
    cy = (F.col("cy") + F.lit(0.5)) * F.lit(cell_size)
    centre_in = F.size(F.filter(F.col("edges"), lambda e: _crosses(e, cx, cy))) % 2 == 1
    ray_edges = F.filter(
        F.col("edges"),
        lambda e: (F.greatest(e["y1"], e["y2"]) >= ylo)
        & (F.least(e["y1"], e["y2"]) <= yhi)
        & (F.greatest(e["x1"], e["x2"]) >= xlo),
    )
    classified = per_cell.withColumn("__near", near).withColumn(
        "__full", ~F.col("__near") & centre_in
    ).filter(F.col("__near") | F.col("__full"))
    cand = F.struct(
        F.col(id_col).alias("zone_id"),
        *[F.col(c).alias(c) for c in keep],
        F.col("__full").alias("full"),
        F.col("xmin"),
        F.col("xmax"),
        F.col("ymin"),
        F.col("ymax"),
        F.when(F.col("__near"), ray_edges).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")).alias("edges"),
    )
    return classified.groupBy("cx", "cy").agg(F.collect_list(cand).alias("cands"))


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    cross = dx * (y - e["y1"]) - dy * (x - e["x1"])
    scale = F.abs(dx) + F.abs(dy)
    return (
        (F.abs(cross) <= F.lit(EDGE_TOLERANCE) * scale)
        & (x >= F.least(e["x1"], e["x2"]))
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"]))
        & (y <= F.greatest(e["y1"], e["y2"]))
    )


def _crosses(e: Column, x: Column, y: Column) -> Column:
    # The ray from (x, y) towards +x crosses the edge when the edge straddles
    # the ray's line (half-open, so a shared vertex counts once) and the
    # crossing lies to the right of the point.
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    cross = dx * (y - e["y1"]) - dy * (x - e["x1"])
    return ((e["y1"] > y) != (e["y2"] > y)) & ((cross > 0) == (e["y2"] > e["y1"]))


def _verdict(z: Column, x: Column, y: Column) -> tuple[Column, Column]:
    """(inside, on_edge) of a point against one candidate of its cell."""
    in_box = (x >= z["xmin"]) & (x <= z["xmax"]) & (y >= z["ymin"]) & (y <= z["ymax"])
    on_edge = F.when(z["full"], F.lit(False)).otherwise(
        in_box & F.exists(z["edges"], lambda e: _on_edge(e, x, y))
    )
    odd = F.size(F.filter(z["edges"], lambda e: _crosses(e, x, y))) % 2 == 1
    inside = F.when(z["full"], F.lit(True)).when(in_box & ~on_edge, odd).otherwise(F.lit(False))
    return inside, on_edge


def _judge(z: Column, x: Column, y: Column, keep: Sequence[str]) -> Column:
    inside, on_edge = _verdict(z, x, y)
    return F.struct(
        z["zone_id"].alias("zone_id"),
        *[z[c].alias(c) for c in keep],
        inside.alias("inside"),
        on_edge.alias("on_edge"),
    )


def valid_point(x: str, y: str) -> Column:
    """Coordinates present and not NaN."""
    return F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y)


def _index_join(
    points: DataFrame,
    zones: DataFrame,
    x: str,
    y: str,
    cell_size: float | None,
    keep: Sequence[str],
    how: str,
    max_broadcast_bytes: float,
    id_col: str,
    rings_col: str,
) -> DataFrame:
    """Valid points joined to the grid index on their cell (``cands`` column).

    The index is broadcast when its bounded size fits ``max_broadcast_bytes``;
    otherwise both sides are shuffled on the cell key.  Where zones use
    several cell sizes, a point is looked up once in each.
    """
    plan = grid_plan(zones, cell_size, rings_col)
    size = plan.cell_size
    located = points.filter(valid_point(x, y))
    if len(plan.sizes) > 1:
        own_size = _zone_cell_size(F.flatten(F.col(rings_col)), size)
        found = []
        for i, level in enumerate(plan.sizes):
            index = cell_index(zones.filter(own_size == level), level, id_col, rings_col, keep)
            index = index.toDF(f"__cx{i}", f"__cy{i}", f"__cands{i}")
            if plan.max_bytes <= max_broadcast_bytes:
                index = F.broadcast(index)
            here = (_cell(F.col(x), level) == F.col(f"__cx{i}")) & (_cell(F.col(y), level) == F.col(f"__cy{i}"))
            located = located.join(index, here, "left").drop(f"__cx{i}", f"__cy{i}")
            found.append(f"__cands{i}")
        joined = located.withColumn("cands", F.flatten(F.array_compact(F.array(*found)))).drop(*found)
        return joined.filter(F.size("cands") > 0) if how == "inner" else joined
    index = cell_index(zones, plan.sizes[0], id_col, rings_col, keep)
    size = plan.sizes[0]
    if plan.max_bytes <= max_broadcast_bytes:
        index = F.broadcast(index)
    pts = located.withColumns(
        {"__cx": _cell(F.col(x), size), "__cy": _cell(F.col(y), size)}
    )
    joined = pts.join(
        index,
        (pts["__cx"] == index["cx"]) & (pts["__cy"] == index["cy"]),
        how,
    )
    return joined.drop("__cx", "__cy", "cx", "cy")


def locate(
    points: DataFrame,
    zones: DataFrame,
    x: str = "longitude",
    y: str = "latitude",
    cell_size: float | None = None,
    keep: Sequence[str] = (),
    how: str = "inner",
    max_broadcast_bytes: float = DEFAULT_BROADCAST_BYTES,
    id_col: str = "zone_id",
    rings_col: str = "rings",
) -> DataFrame:
    """Attach ``zone_hits``: the candidate zones of each point with their verdict.

    ``zone_hits`` is ``array<struct<zone_id, <keep...>, inside, on_edge>>``
    over the zones whose box holds the point.  ``how='inner'`` keeps only
    points whose cell has candidates; ``how='left'`` keeps every point with
    valid coordinates (an empty list for the rest).  Points with null or NaN
    coordinates are dropped.  ``cell_size=None`` picks one from the zones.
    """
    joined = _index_join(points, zones, x, y, cell_size, keep, how, max_broadcast_bytes, id_col, rings_col)
    px, py = F.col(x), F.col(y)
    hits = F.transform(
        F.coalesce(F.col("cands"), F.array()),
        lambda z: _judge(z, px, py, keep),
    )
    return joined.withColumn("zone_hits", hits).drop("cands")


def points_in_zones(
    points: DataFrame,
    zones: DataFrame,
    x: str = "longitude",
    y: str = "latitude",
    cell_size: float | None = None,
    keep: Sequence[str] = (),
    max_broadcast_bytes: float = DEFAULT_BROADCAST_BYTES,
    id_col: str = "zone_id",
    rings_col: str = "rings",
) -> DataFrame:
    """Inner spatial join: one row per point and zone strictly containing it.

    Adds ``zone_id`` and the ``keep`` zone attributes to the point's columns.
    Points on a boundary or outside every zone give no row.  Candidates are
    exploded into rows first, so the box test and the fast path for cells
    wholly inside a zone run as generated code; only candidates in edge
    cells cast rays.
    """
    joined = _index_join(points, zones, x, y, cell_size, keep, "inner", max_broadcast_bytes, id_col, rings_col)
    cols = [c for c in joined.columns if c != "cands"]
    exploded = joined.select(*cols, F.explode("cands").alias("__z"))
    inside, _ = _verdict(F.col("__z"), F.col(x), F.col(y))
    return exploded.filter(inside).select(
        *cols,
        F.col("__z.zone_id").alias("zone_id"),
        *[F.col(f"__z.{c}").alias(c) for c in keep],
    )


def zones_well_around(points: DataFrame, zones: DataFrame, margin: Column, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """``points`` with ``zone_ids``: the zones containing a point that has no edge within ``margin``.

    The list is empty for points outside all zones, for those without finite coordinates,
    and for those that may have an edge so near, which includes all about the sides of grid cells.
    """
    finite = F.coalesce((F.abs(x) < float("inf")) & (F.abs(y) < float("inf")), F.lit(False))
    placed = points.withColumns({"__x": F.when(finite, F.col(x)).otherwise(0.0), "__y": F.when(finite, F.col(y)).otherwise(0.0), "__margin": margin})
    joined = _index_join(placed, zones, "__x", "__y", None, (), "left", DEFAULT_BROADCAST_BYTES, "zone_id", "rings")
    px, py, m = F.col("__x"), F.col("__y"), F.col("__margin")
    clear = finite
    for size in grid_plan(zones).sizes:
        for v in (px, py):
            clear = clear & (_cell(v - m, size) == _cell(v + m, size))

    def near(e: Column) -> Column:
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        return (
            (F.abs(dx * (py - e["y1"]) - dy * (px - e["x1"])) <= m * (F.abs(dx) + F.abs(dy)))
            & (px >= F.least(e["x1"], e["x2"]) - m)
            & (px <= F.greatest(e["x1"], e["x2"]) + m)
            & (py >= F.least(e["y1"], e["y2"]) - m)
            & (py <= F.greatest(e["y1"], e["y2"]) + m)
        )

    around = F.transform(F.filter("cands", lambda z: _verdict(z, px, py)[0]), lambda z: z["zone_id"])
    found = F.when(clear & ~F.exists("cands", lambda z: F.exists(z["edges"], near)), around)
    return joined.select(*points.columns, F.coalesce(found, F.array().cast(f"array<{zones.schema['zone_id'].dataType.simpleString()}>")).alias("zone_ids"))


def point_status(
    points: DataFrame,
    zones: DataFrame,
    x: str = "longitude",
    y: str = "latitude",
    cell_size: float | None = None,
    **kwargs,
) -> DataFrame:
    """Label each valid point ``inside``, ``boundary`` or ``outside``.

    ``inside`` when strictly inside some zone; otherwise ``boundary`` when on
    an edge or vertex of some zone ring; otherwise ``outside``.  No shuffle of
    the points: each point's verdict comes from its own row.
    """
    located = locate(points, zones, x, y, cell_size, how="left", **kwargs)
    hits = F.col("zone_hits")
    status = (
        F.when(F.exists(hits, lambda h: h["inside"]), F.lit(STATUS_INSIDE))
        .when(F.exists(hits, lambda h: h["on_edge"]), F.lit(STATUS_BOUNDARY))
        .otherwise(F.lit(STATUS_OUTSIDE))
    )
    return located.withColumn("status", status).drop("zone_hits")

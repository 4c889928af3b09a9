"""The nearest zone of every point, by the distance to the zones' edges.

Points well inside a zone need no search: they are told from the zones of their grid cell,
row by row.  Only the others, on borders and outside, are searched as follows.

Zones are spread over grid cells that their boxes reach when widened by one cell, so a
point finds in its own cell every zone nearer than a cell's width.  Boxes bound the
distances from below and above, and only zones that can still be the nearest have their
edges measured.  Points whose nearest zone is not certain at one cell width are searched
again with larger cells, until a cell spans all zones.

Every step of the search is an equi-join or a grouped aggregate over distinct places, so a place with
very many rows is searched once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.operators.nearby import EARTH_RADIUS
from blockwise.operators.spatial import grid_plan, points_in_zones, zone_geometry, zones_well_around
from blockwise.runtime import checked_broadcast, written_once

# Zones at most this much farther than the nearest one tie with it.
TIE_METRES = 1e-3
_GROWTH = 8
_METRES_PER_DEGREE = math.radians(EARTH_RADIUS)


def _east(x: Column | str, lon: str, lat: str) -> Column:
    """Metres from the point to longitude ``x`` on a flat map around the point."""
    x = F.col(x) if isinstance(x, str) else x
    return (x - F.col(lon)) * F.cos(F.radians(lat)) * _METRES_PER_DEGREE


def _north(y: Column | str, lat: str) -> Column:
    y = F.col(y) if isinstance(y, str) else y
    return (y - F.col(lat)) * _METRES_PER_DEGREE


def _box_distances(lon: str, lat: str) -> tuple[Column, Column]:
    """Least and largest distance from the point to anything within a zone's box."""
    sides = [(_east("xmin", lon, lat), _east("xmax", lon, lat)), (_north("ymin", lat), _north("ymax", lat))]
    least = [F.greatest(low, -high, F.lit(0.0)) for low, high in sides]
    most = [F.greatest(F.abs(low), F.abs(high)) for low, high in sides]
    return F.hypot(*least), F.hypot(*most)


def _edge_distance(lon: str, lat: str) -> Column:
    """Distance from the point to the edge (x1, y1) - (x2, y2)."""
    ax, ay = _east("x1", lon, lat), _north("y1", lat)
    dx, dy = _east("x2", lon, lat) - ax, _north("y2", lat) - ay
    square = dx * dx + dy * dy
    along = F.when(square > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(ax * dx + ay * dy) / square))).otherwise(0.0)
    return F.hypot(ax + along * dx, ay + along * dy)


def nearest_zone(points: DataFrame, zones: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """``points`` with ``zone_id`` and ``distance_m`` of the nearest zone.

    The distance is 0 inside a zone, else that to its nearest edge; zones at most a
    millimetre farther than the nearest tie, and the smallest id wins.  Both are null for
    points without finite coordinates, and without any zones.
    """
    # degrees that are at least the distance at which zones tie, east-west and north-south
    margin = 2 * TIE_METRES / (_METRES_PER_DEGREE * F.abs(F.cos(F.radians(lat))))
    located = written_once(zones_well_around(points, zones, margin, lon, lat), "points-located")
    inside = located.where(F.size("zone_ids") > 0).select(*points.columns, F.array_min("zone_ids").alias("zone_id"), F.lit(0.0).alias("distance_m"))
    return inside.union(_searched(located.where(F.size("zone_ids") == 0).select(*points.columns), zones, lon, lat))


def _searched(points: DataFrame, zones: DataFrame, lon: str, lat: str) -> DataFrame:
    """The same for points anywhere, by a search of the distinct places among them."""
    finite = (F.abs(lon) < float("inf")) & (F.abs(lat) < float("inf"))
    places = written_once(points.where(finite).select(lon, lat).distinct(), "places")
    holding = points_in_zones(places, zones, lon, lat).select(lon, lat, "zone_id", F.lit(True).alias("holds"))
    holding = written_once(holding, "places-in-zones")
    geometry = written_once(zone_geometry(zones), "zone-edges")
    boxes = geometry.drop("edges")
    edges = checked_broadcast(geometry.select("zone_id", F.inline("edges")))
    all_zones = boxes.agg(*(f(c) for c in ("xmin", "xmax", "ymin", "ymax") for f in (F.min, F.max))).first()
    found, left, size = [], places, grid_plan(zones).cell_size
    if all_zones[0] is not None:
        x_low, x_high, y_low, y_high = all_zones[0], all_zones[3], all_zones[4], all_zones[7]
        last = False
        while not last and not left.isEmpty():
            last = size > max(x_high - x_low, y_high - y_low)

            def cell(value: Column, low: float, high: float) -> Column:
                # places beyond all zones count to the outermost cells
                return F.floor(F.greatest(F.lit(low - size), F.least(F.lit(high + size), value)) / size)

            reached = boxes.withColumn("cx", F.explode(F.sequence(F.floor(F.col("xmin") / size) - 2, F.floor(F.col("xmax") / size) + 2)))
            reached = reached.withColumn("cy", F.explode(F.sequence(F.floor(F.col("ymin") / size) - 2, F.floor(F.col("ymax") / size) + 2)))
            placed = left.withColumns({"cx": cell(F.col(lon), x_low, x_high), "cy": cell(F.col(lat), y_low, y_high)})
            least, most = _box_distances(lon, lat)
            near = placed.join(reached, ["cx", "cy"]).join(holding, [lon, lat, "zone_id"], "left")
            near = near.select(lon, lat, "zone_id", "holds", least.alias("least"), F.when(F.col("holds"), 0.0).otherwise(most).alias("most"))
            bound = near.groupBy(lon, lat).agg(F.min("most").alias("bound"))
            open_zones = near.join(bound, [lon, lat]).where(F.col("holds") | (F.col("least") <= F.col("bound") + 2 * TIE_METRES))
            measured = open_zones.join(edges, "zone_id").groupBy(lon, lat, "zone_id").agg(
                F.min(F.when(F.col("holds"), 0.0).otherwise(_edge_distance(lon, lat))).alias("away")
            )
            ranked = measured.groupBy(lon, lat).agg(F.min("away").alias("distance_m"), F.collect_list(F.struct("zone_id", "away")).alias("zones"))
            ties = F.filter("zones", lambda z: z["away"] <= F.col("distance_m") + TIE_METRES)
            best = ranked.select(lon, lat, F.array_min(F.transform(ties, lambda z: z["zone_id"])).alias("zone_id"), "distance_m")
            # a zone that was not met lies at least one cell away
            sure = F.col("distance_m") + 2 * TIE_METRES < size * _METRES_PER_DEGREE * F.least(F.lit(1.0), F.abs(F.cos(F.radians(lat))))
            best = written_once(best if last else best.where(sure), "nearest-zones")
            found.append(best)
            left = written_once(left.join(best, [lon, lat], "left_anti"), "places-left")
            size *= _GROWTH
    nearest = places.select(lon, lat, F.lit(None).cast("int").alias("zone_id"), F.lit(None).cast("double").alias("distance_m")).limit(0)
    for part in found:
        nearest = nearest.union(part)
    away = F.when(F.col("distance_m") < TIE_METRES, 0.0).otherwise(F.col("distance_m"))
    return points.join(nearest.withColumn("distance_m", away), [lon, lat], "left").select(*points.columns, "zone_id", "distance_m")

"""Counts of events within a distance of points on the globe.

Latitude and longitude make a poor grid for distances: a degree of longitude
shrinks towards the poles and jumps at the date line.  Points are therefore
placed on a sphere in three dimensions and cut into cubes four times as wide as
the distance sought.  Every event lies in one cube, and a point is sent to the
few cubes that its surroundings reach, anywhere on the globe.

Within a cube, events are sorted into the cells of a fine grid.  Of each row of cells,
the part that is near a point for certain is counted with running totals, and only
events in cells about the rim of the circle have their distance measured.  Where events
are dense, that is a small share of those nearby.  The points of a cube that holds very
many are dealt to several tasks, each with the cube's events.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0

# Points searched at a time, which bounds the memory that their rims take.
_POINTS_AT_ONCE = 4096
# Points of one cube searched by one task.
_POINTS_A_TASK = 50_000
# Events in a square as wide as a row of cells is high: fewer make more rows to look up, more make a wider rim.
_EVENTS_A_CELL = 4.0
# Added to and taken from the limits of a search, in metres, against rounding.
_SLACK = 1e-5


def _sphere(lat: Column, lon: Column) -> list[Column]:
    """The point's place in metres from the centre of the globe."""
    phi, theta = F.radians(lat), F.radians(lon)
    return [axis * EARTH_RADIUS for axis in (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi))]


def _finite(*cols: str) -> Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & (F.abs(F.col(c)) < F.lit(float("inf")))
    return ok


def _places(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, theta = np.radians(lat), np.radians(lon)
    return EARTH_RADIUS * np.stack([np.cos(phi) * np.cos(theta), np.cos(phi) * np.sin(theta), np.sin(phi)], axis=1)


def sums_within(points: np.ndarray, events: np.ndarray, weights: np.ndarray, chord: float) -> np.ndarray:
    """Per point, the sums of the ``weights`` columns over events at most ``chord`` away in a straight line.

    Points and events are rows of x, y, z; weights are whole numbers.
    """
    # axes along the ground: east, north and up at the middle of the events
    up = events.mean(axis=0)
    up = up / np.linalg.norm(up) if np.linalg.norm(up) > 0 else np.array([0.0, 0.0, 1.0])
    east = np.cross(np.eye(3)[np.argmin(np.abs(up))], up)
    east /= np.linalg.norm(east)
    axes = np.stack([east, np.cross(up, east), up], axis=1)
    middle = events.mean(axis=0)
    seen, found = (points - middle) @ axes, (events - middle) @ axes

    low, high = found.min(axis=0), found.max(axis=0)
    area = max(high[0] - low[0], 1.0) * max(high[1] - low[1], 1.0)
    height = min(max(math.sqrt(_EVENTS_A_CELL * area / len(found)), chord / 1000), chord)
    width = height / 2
    rows, cols = int((high[1] - low[1]) / height) + 1, int((high[0] - low[0]) / width) + 1
    cell = ((found[:, 1] - low[1]) / height).astype(np.int64) * cols + ((found[:, 0] - low[0]) / width).astype(np.int64)
    order = np.argsort(cell)
    first_of = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=rows * cols))])
    found = found[order]
    weights = np.ascontiguousarray(weights[order].T)
    total = np.concatenate([np.zeros((len(weights), 1), np.int64), np.cumsum(weights, axis=1)], axis=1)

    sums = np.zeros((len(seen), len(weights)), np.int64)
    own = np.floor((seen[:, 1] - low[1]) / height).astype(np.int64)
    together = np.lexsort([seen[:, 0], own])  # neighbours look at the same events
    reach = int(chord / height) + 1
    for first in range(0, len(seen), _POINTS_AT_ONCE):
        chosen = together[first : first + _POINTS_AT_ONCE]
        part = seen[chosen]
        x, y, z = np.ascontiguousarray(part.T)
        out = np.zeros((len(weights), len(chosen)), np.int64)
        climb = np.maximum(np.abs(z - low[2]), np.abs(z - high[2])) ** 2
        for step in range(-reach, reach + 1):
            row = own[chosen] + step
            below = low[1] + row * height - y
            above = below + height
            wide = chord**2 - np.maximum(0.0, np.maximum(below, -above) - _SLACK) ** 2
            use = np.flatnonzero((row >= 0) & (row < rows) & (wide >= 0))
            if not len(use):
                continue
            sure = chord**2 - (np.maximum(-below[use], above[use]) + _SLACK) ** 2 - climb[use]
            outer, inner = np.sqrt(wide[use]) + _SLACK, np.sqrt(np.maximum(sure, 0.0)) - _SLACK
            at, start = x[use] - low[0], row[use] * cols
            # cells that the circle may touch, and among them those wholly inside
            begin = np.clip(np.floor((at - outer) / width), 0, cols).astype(np.int64)
            end = np.clip(np.floor((at + outer) / width) + 1, 0, cols).astype(np.int64)
            near = np.clip(np.ceil((at - inner) / width).astype(np.int64), begin, end)
            far = np.clip(np.floor((at + inner) / width).astype(np.int64), near, end)
            begin, near, far, end = (first_of[start + column] for column in (begin, near, far, end))
            out[:, use] += total[:, far] - total[:, near]

            # the events of the other cells are measured
            size = np.concatenate([near - begin, end - far])
            ends = np.cumsum(size)
            if not ends[-1]:
                continue
            event = np.arange(ends[-1]) + np.repeat(np.concatenate([begin, far]) - ends + size, size)
            sides = np.concatenate([use, use])
            gap = found[event] - np.repeat(part[sides], size, axis=0)
            hit = np.einsum("ij,ij->i", gap, gap) <= chord**2
            for column, weight in zip(out, weights):
                met = np.concatenate([[0], np.cumsum(weight[event] * hit)])
                column[use] += (met[ends] - met[ends - size]).reshape(2, -1).sum(axis=0)
        sums[chosen] = out.T
    return sums


def deal_busy_groups(points: DataFrame, events: DataFrame, keys: list[str], most: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``__part`` that cuts groups of over ``most`` points into parts of about that size.

    Each point lies in one part of its group; each event is in all of them.
    """
    parts = F.ceil(F.col("count") / most).cast("int")
    busy = F.broadcast(points.groupBy(*keys).count().where(F.col("count") > most).select(*keys, parts.alias("__parts")))
    known = F.coalesce("__parts", F.lit(1))
    spread = F.pmod(F.xxhash64(*[c for c in points.columns if c not in keys]), known).cast("int")
    return (
        points.join(busy, keys, "left").withColumn("__part", spread).drop("__parts"),
        events.join(busy, keys, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), known - 1))).drop("__parts"),
    )


def counts_nearby(
    points: DataFrame,
    events: DataFrame,
    metres: float,
    counts: dict[str, Column],
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """``points`` with, for each name in ``counts``, the sum of that whole-number column over near events.

    Events at the same place are added up first and equal points are searched
    once, so a place with very many rows is searched as one.  Points that
    are missing or not finite are near nothing and get 0.
    """
    names, cube = list(counts), ["__x", "__y", "__z"]
    width = 4 * metres
    places = (
        events.filter(_finite(lat, lon))
        .groupBy(F.col(lat).alias("__lat"), F.col(lon).alias("__lon"))
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in counts.items()])
    )
    places = places.withColumns({c: F.floor(v / width) for c, v in zip(cube, _sphere(F.col("__lat"), F.col("__lon")))})

    seekers = points.filter(_finite(lat, lon)).select(lat, lon).distinct()
    reach = metres * 1.000001  # a hair wider, so rounding cannot skip a cube
    for c, v in zip(cube, _sphere(F.col(lat), F.col(lon))):
        seekers = seekers.withColumn(c, F.explode(F.sequence(F.floor((v - reach) / width), F.floor((v + reach) / width))))

    # the straight line between points that far apart along the ground
    chord = 2 * EARTH_RADIUS * math.sin(min(metres / (2 * EARTH_RADIUS), math.pi / 2))

    def search(here: pa.Table, around: pa.Table) -> pa.Table:
        here = here.select([lat, lon])
        if not here.num_rows or not around.num_rows:
            sums = np.zeros((0, len(names)), np.int64)
            here = here.slice(0, 0)
        else:
            weights = np.stack([around[name].to_numpy() for name in names], axis=1)
            sums = sums_within(
                _places(here[lat].to_numpy(), here[lon].to_numpy()), _places(around["__lat"].to_numpy(), around["__lon"].to_numpy()), weights, chord
            )
        return pa.table([*here.columns, *[pa.array(sums[:, i]) for i in range(len(names))]], names=[lat, lon, *names])

    fields = ", ".join([f"`{lat}` double", f"`{lon}` double", *[f"`{name}` long" for name in names]])
    groups = [*cube, "__part"]
    # a fixed number of partitions, as a search takes far longer than the size of its rows suggests
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seekers, places = (df.repartition(tasks, *groups) for df in deal_busy_groups(seekers, places, cube, _POINTS_A_TASK))
    near = seekers.groupBy(*groups).cogroup(places.groupBy(*groups)).applyInArrow(search, fields)
    near = near.groupBy(lat, lon).agg(*[F.sum(name).alias(name) for name in names])
    return points.join(near, [lat, lon], "left").select(
        *[F.col(c) for c in points.columns], *[F.coalesce(F.col(name), F.lit(0)).alias(name) for name in names]
    )

"""Nearest zones and nearest names against brute force; all rows are made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from blockwise.operators import nearest
from blockwise.operators.nearest import nearest_zone
from blockwise.operators.similar_names import nearest_names

METRES = 6_371_000 * math.pi / 180


def box(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def away(px, py, rings):
    """0 strictly inside, else the distance to the nearest edge."""
    k, best, inside = math.cos(math.radians(py)), math.inf, False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) / (y2 - y1) * (x2 - x1):
                inside = not inside
            ax, ay, bx, by = (x1 - px) * k, y1 - py, (x2 - px) * k, y2 - py
            dx, dy = bx - ax, by - ay
            t = max(0.0, min(1.0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
            best = min(best, math.hypot(ax + t * dx, ay + t * dy) * METRES)
    return 0.0 if inside and best > 1e-4 else best


def test_nearest_zone_equals_brute_force(spark):
    rng = random.Random(4)
    zones = {10 * i + j: [box(-74 + 0.02 * i, 40.5 + 0.03 * j, 0.02, 0.03)] for i in range(5) for j in range(5) if (i, j) != (2, 2)}
    zones[500] = [box(-73.2, 40.1, 0.001, 0.001), box(-75.5, 41.9, 0.01, 0.3)]
    rows = [(i, [[{"x": x, "y": y} for x, y in r] for r in rings]) for i, rings in zones.items()]
    frame = spark.createDataFrame(rows, "zone_id int, rings array<array<struct<x: double, y: double>>>")
    points = [(rng.uniform(-74.05, -73.85), rng.uniform(40.45, 40.7)) for _ in range(200)]
    points += [(rng.uniform(-79, -70), rng.uniform(38, 44)) for _ in range(60)]
    points += [(-73.98, 40.53), (-73.99, 40.53), (-73.98, 40.545), (-73.97, 40.529999999999), (150.0, -80.0), (0.0, 89.9), (-74.0, 40.5)] * 2
    odd = [(None, 40.5), (float("nan"), 40.5), (float("inf"), 40.5)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points + odd)], "n int, longitude double, latitude double").repartition(4)
    got = {r["n"]: (r["zone_id"], r["distance_m"]) for r in nearest_zone(table, frame).collect()}
    assert len(got) == len(points) + 3 and all(got[len(points) + i] == (None, None) for i in range(3))
    for i, (x, y) in enumerate(points):
        found = {z: away(x, y, rings) for z, rings in zones.items()}
        least = min(found.values())
        assert got[i][0] == min(z for z, d in found.items() if d <= least + 1e-3), (x, y)
        assert got[i][1] == pytest.approx(0.0 if least < 1e-3 else least, rel=1e-9, abs=1e-6)


def test_points_well_inside_zones_are_not_searched(spark, monkeypatch):
    rows = [(i, [[{"x": x, "y": y} for x, y in box(-74 + 0.02 * i, 40.5, 0.02, 0.03)]]) for i in range(4)]
    zones = spark.createDataFrame(rows, "zone_id int, rings array<array<struct<x: double, y: double>>>")
    points = spark.range(400).selectExpr("-73.9997D + 0.0001987D * id AS longitude", "40.5111D AS latitude")
    searched, search = [], nearest._searched
    monkeypatch.setattr(nearest, "_searched", lambda left, *rest: searched.append(left.count()) or search(left, *rest))
    got = nearest_zone(points, zones).collect()
    assert len(got) == 400 and searched[0] < 10
    assert all(r["zone_id"] == int((r["longitude"] + 74) / 0.02) and r["distance_m"] == 0 for r in got)


def test_no_zones(spark):
    zones = spark.createDataFrame([], "zone_id int, rings array<array<struct<x: double, y: double>>>")
    out = nearest_zone(spark.createDataFrame([(1.0, 2.0)], "longitude double, latitude double"), zones)
    assert [tuple(r) for r in out.collect()] == [(1.0, 2.0, None, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_all_pairs(spark):
    rng = random.Random(6)
    base = ["fox terrace", "upper east side", "é-ville", "aaaaaaaa", "ab", "", " ", "bay", "the far end of the long island road", "漢字 park"]
    known = base + ["".join(rng.choice("abcé ") for _ in range(rng.randrange(14))) for _ in range(60)]

    def spoilt(name):
        letters = list(name)
        for _ in range(rng.randrange(1, 9)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "a"])
        return "".join(letters)

    asked = {spoilt(rng.choice(known)) for _ in range(120)} | {"", "z", "q" * 90, "🙂"}
    frames = [spark.createDataFrame([(n,) for n in part], "name string") for part in (asked, known)]
    got = {r["name"]: (r["edits"], r["suggested_name"]) for r in nearest_names(*frames).collect()}
    assert got == {a: min((edits(a, k), k) for k in known) for a in asked}


def test_no_names_to_choose_from(spark):
    none = spark.createDataFrame([], "name string")
    out = nearest_names(spark.createDataFrame([("a",)], "name string"), none).collect()
    assert [tuple(r) for r in out] == [("a", None, None)] and nearest_names(none, none).collect() == []

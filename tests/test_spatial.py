"""Point-in-polygon join: hand-built polygon cases and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from blockwise.operators.spatial import grid_plan, point_status, points_in_zones
from plan_text import plan_text

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
ZONES = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("ntaname", T.StringType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
    ]
)


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


@pytest.fixture(scope="module")
def zones(spark):
    # One zone: a concave shell with a notch, a square hole, and a second part.
    shell = ring((0, 0), (8, 0), (8, 8), (4, 4), (0, 8))
    hole = ring((1, 1), (3, 1), (3, 3), (1, 3))
    part = ring((10, 0), (12, 0), (12, 2), (10, 2))
    # A second zone fills the hole exactly, sharing its edges.
    inner = ring((1, 1), (3, 1), (3, 3), (1, 3))
    return spark.createDataFrame([(1, "Shell", [shell, hole, part]), (2, "Inner", [inner])], ZONES)


CASES = [
    ((6, 2), [1]),      # interior
    ((1, 4), [1]),      # interior, level with a vertex
    ((11, 1), [1]),     # second part
    ((2, 2), [2]),      # in the hole, so inside the inner zone only
    ((4, 6), []),       # in the notch
    ((9, 1), []),       # between the parts
    ((-1, 4), []),      # outside, level with a vertex
    ((8, 3), []),       # vertical edge
    ((4, 0), []),       # horizontal edge
    ((6, 6), []),       # slanted edge
    ((4, 4), []),       # vertex
    ((1, 2), []),       # edge of the hole, shared by both zones
    ((100, 100), []),   # far away
]


@pytest.fixture(scope="module")
def points(spark):
    rows = [(i, float(x), float(y)) for i, ((x, y), _) in enumerate(CASES)]
    rows.append((len(CASES), None, 1.0))
    rows.append((len(CASES) + 1, float("nan"), 1.0))
    rows.append((0, 6.0, 2.0))  # a repeated point gives a repeated row
    return spark.createDataFrame(rows, "pid int, longitude double, latitude double")


@pytest.mark.parametrize("cell", [0.5, 1.0, 3.0, 1.0 / 64, 50.0])
def test_cases_at_any_cell_size(points, zones, cell):
    got = {}
    for r in points_in_zones(points, zones, cell_size=cell).collect():
        got.setdefault(r["pid"], []).append(r["zone_id"])
    for i, (_, want) in enumerate(CASES):
        expected = sorted(want * (2 if i == 0 else 1))
        assert sorted(got.get(i, [])) == expected, (CASES[i], cell)


def test_status(points, zones):
    status = {r["pid"]: r["status"] for r in point_status(points, zones, cell_size=1.0).collect()}
    assert status[0] == "inside"
    assert status[3] == "inside"
    assert status[4] == "outside"
    assert status[7] == "boundary"
    assert status[10] == "boundary"
    assert status[11] == "boundary"
    assert status[12] == "outside"
    assert len(CASES) not in status  # null coordinate dropped


def test_brute_force_agrees_on_real_tables(spark, sf001):
    from blockwise.plans import zones as zp
    from blockwise.sources.tables import read_complaints, read_zones

    pts = read_complaints(spark, sf001)
    zones = read_zones(spark, sf001)
    fine = sorted(tuple(r) for r in zp.complaint_zones(pts, zones, cell_size=1.0 / 256).collect())
    coarse = sorted(tuple(r) for r in zp.complaint_zones(pts, zones, cell_size=1.0).collect())
    assert fine == coarse and len(fine) > 0


def test_plan_is_broadcast_equi_join_without_python(points, zones):
    plan = plan_text(points_in_zones(points, zones, cell_size=1.0))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan


def test_one_huge_zone_keeps_the_index_small(spark):
    small = [(i, "small", [ring((i, 0), (i + 0.9, 0), (i + 0.9, 0.9), (i, 0.9))]) for i in range(20)]
    huge = (99, "huge", [ring((-3000, -3000), (3000, -2999), (3001, 3000), (-3000, 3001))])
    zones = spark.createDataFrame([*small, huge], ZONES)
    plan = grid_plan(zones)
    assert len(plan.sizes) == 2 and plan.max_pairs < 10_000
    spots = [(0, 0.5, 0.5), (1, 7.5, 0.5), (2, 7.95, 0.5), (3, -2000.0, 2000.0), (4, 5000.0, 0.5), (5, 3.0, 0.5)]
    points = spark.createDataFrame(spots, "pid int, longitude double, latitude double")
    got = sorted((r["pid"], r["zone_id"]) for r in points_in_zones(points, zones).collect())
    assert got == [(0, 0), (0, 99), (1, 7), (1, 99), (2, 99), (3, 99), (5, 99)]
    status = {r["pid"]: r["status"] for r in point_status(points, zones).collect()}
    assert status == {0: "inside", 1: "inside", 2: "inside", 3: "inside", 4: "outside", 5: "inside"}

"""Clusters, shifts and late reports against plain versions; all rows are made up for the test."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from blockwise.plans.crime_patterns import crime_hot_spots, steady_periods, trend_breaks, zone_neighbours
from blockwise.plans.rental_prices import effect_within_groups, price_quartiles

ZONE = "zone_id int, rings array<array<struct<x: double, y: double>>>"


def grid(spark, side):
    def ring(i, j):
        return [{"x": float(x), "y": float(y)} for x, y in ((i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1), (i, j))]

    return spark.createDataFrame([(side * i + j, [ring(i, j)]) for i in range(side) for j in range(side)], ZONE)


def test_neighbours_share_an_edge_not_a_corner(spark):
    pairs = {tuple(r) for r in zone_neighbours(grid(spark, 3)).collect()}
    assert {b for a, b in pairs if a == 4} == {1, 3, 5, 7} and {b for a, b in pairs if a == 0} == {1, 3}
    assert pairs == {(b, a) for a, b in pairs}


def test_hot_spot_scores_equal_plain_version(spark):
    rng = np.random.default_rng(3)
    counts = rng.poisson(20, 36)
    counts[[14, 15, 20]] += 200
    rows = [(i, int(c)) for i, c in enumerate(counts) if i != 7]
    counts[7] = 0
    got = {r["zone_id"]: r for r in crime_hot_spots(grid(spark, 6), spark.createDataFrame(rows, "zone_id int, crime_count long")).collect()}
    assert len(got) == 36 and max(got, key=lambda z: got[z]["z_score"]) in (14, 15, 20)
    for z in range(36):
        near = [n for n in range(36) if abs(n // 6 - z // 6) + abs(n % 6 - z % 6) <= 1]
        # mean and deviation of a sum of len(near) counts drawn without replacement
        spread = math.sqrt(len(near) * counts.var() * (36 - len(near)) / 35)
        assert got[z]["local_count"] == counts[near].sum()
        assert got[z]["z_score"] == pytest.approx((counts[near].sum() - len(near) * counts.mean()) / spread)


def test_equal_counts_have_no_score(spark):
    same = spark.createDataFrame([(i, 5) for i in range(9)], "zone_id int, crime_count long")
    assert {r["z_score"] for r in crime_hot_spots(grid(spark, 3), same).collect()} == {None}
    assert [r["z_score"] for r in crime_hot_spots(grid(spark, 1), same).collect()] == [None]


def cheapest_split(counts):
    """All splits, by cost, number of periods and lengths."""
    n = len(counts)
    best = None
    for cuts in itertools.product((False, True), repeat=n - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [n]
        lengths = [e - s for s, e in zip([0, *ends], ends)]
        cost = 0.0
        for s, e in zip([0, *ends], ends):
            c = sum(counts[s:e])
            cost += 3 * math.log(n) - (2 * c * math.log(c / (e - s)) if c else 0)
        if best is None or cost < best[0] - 1e-9 * abs(best[0]) or (abs(cost - best[0]) <= 1e-9 * abs(best[0]) and (len(lengths), lengths) < best[1:]):
            best = (cost, len(lengths), lengths)
    return best[2]


@pytest.mark.parametrize("seed", range(12))
def test_periods_equal_the_cheapest_of_all_splits(seed):
    rng = np.random.default_rng(seed)
    counts = np.concatenate([rng.poisson(level, 1 + rng.integers(5)) for level in rng.choice([0, 2, 9, 40], 3)])[:11]
    assert steady_periods(counts) == cheapest_split(counts.tolist())


def test_planted_shift_is_found_and_a_flat_series_is_whole(spark):
    months = [f"{y}-{m:02}" for y in (2020, 2021, 2022) for m in range(1, 13)]
    rows = [("shifted", m, 10 if i < 17 else 60) for i, m in enumerate(months)] + [("flat", m, 8) for m in months] + [("rare", "2021-05", 1)]
    got = trend_breaks(spark.createDataFrame(rows, "ntaname string, year_month string, crime_count long")).collect()
    found = {(r["ntaname"], r["first_month"]): (r["last_month"], r["months"], r["crime_count"], r["mean_count"]) for r in got}
    assert found == {
        ("shifted", "2020-01"): ("2021-05", 17, 170, 10.0), ("shifted", "2021-06"): ("2022-12", 19, 1140, 60.0),
        ("flat", "2020-01"): ("2022-12", 36, 288, 8.0), ("rare", "2020-01"): ("2022-12", 36, 1, 1 / 36),
    }


def test_no_series(spark):
    assert trend_breaks(spark.createDataFrame([], "ntaname string, year_month string, crime_count long")).collect() == []


def test_quartiles_are_prices_that_occur(spark):
    rows = [(i, 1, "small", f"${i}.00") for i in range(1, 5)] + [(1, 0, "small", "$900")] + [(i, 1, "large", f"${i:,}.50") for i in range(1000, 3001)]
    rows += [(9001, 1, "small", None), (9002, 1, "small", "free"), (9003, 1, "none", "")]
    listings = spark.createDataFrame(rows, "id long, scrape_id long, neighbourhood_cleansed string, price string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in price_quartiles(listings).collect()}
    assert got == {"small": (4, 1.0, 2.0, 3.0), "large": (2001, 1500.5, 2000.5, 2500.5)}


def test_effect_ignores_differences_between_groups(spark):
    rng = np.random.default_rng(1)
    rows = [(int(g), int(x), float(3 * x + 1000 * g + rng.normal())) for g in range(4) for x in rng.integers(0, 50, 60)] + [(9, 5, 7.0)]
    out = effect_within_groups(spark.createDataFrame(rows, "g int, x int, y double"), ["g"], "x", ["y"]).first()
    assert (out["rentals"], out["groups"]) == (241, 5) and out["effect"] == pytest.approx(3, abs=0.02) and 0 < out["std_error"] < 0.02
    flat = effect_within_groups(spark.createDataFrame([(1, 5, 1.0), (1, 5, 2.0), (2, 6, 3.0)], "g int, x int, y double"), ["g"], "x", ["y"]).first()
    assert tuple(flat) == ("y", 3, 2, None, None)

"""Crime rates, nearby crimes, amenities and held-out fits on small rows made up for the tests."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockwise.operators import nearby
from blockwise.operators.nearby import EARTH_RADIUS, counts_nearby, deal_busy_groups, sums_within
from blockwise.operators.stats import holdout_report, pearson_corr
from blockwise.plans import jobs, zones as zone_plans
from blockwise.plans.amenities import amenity_effects
from blockwise.sources.tables import read_listings

SQUARE = "array(array(struct({0}D x, 0D y), struct({1}D x, 0D y), struct({1}D x, 1D y), struct({0}D x, 1D y)))"


def test_rates_per_zone_and_year(spark):
    zones = spark.range(3).selectExpr("cast(id AS int) zone_id", "'n' ntaname", "id AS x").withColumn(
        "rings", F.expr("CASE x " + " ".join(f"WHEN {i} THEN {SQUARE.format(i, i + 1)}" for i in range(3)) + " END")
    )
    clean = spark.createDataFrame(
        [(0.5, 0.5, "01/02/2020", 1), (0.5, 0.5, "01/02/2020", 1), (0.5, 0.5, "05/02/2020", 0),
         (0.5, 0.5, "01/02/2021", 0), (1.5, 0.5, "01/02/2020", 1), (2.5, 0.5, "01/02/2020", 0), (9.0, 9.0, "01/02/2020", 1)],
        "longitude double, latitude double, cmplnt_fr_dt string, binary_col int",
    )
    population = spark.createDataFrame([(0, 2000), (1, 0), (77, 5)], "zone_id long, population long")
    got = {tuple(r) for r in zone_plans.zone_crime_rates(clean, zones.drop("x"), population).collect()}
    assert got == {
        (0, 2020, 3, 2, 2000, 1.5, 1.0),
        (0, 2021, 1, 0, 2000, 0.5, 0.0),
        (1, 2020, 1, 1, 0, None, None),
        (2, 2020, 1, 0, None, None, None),
    }


def test_yearly_counts_add_up_to_the_zone_totals(spark, sf0001):
    totals = {r["zone_id"]: r["total_count"] for r in jobs.zone_law_category_counts(spark, sf0001).collect()}
    years = jobs.zone_crime_rates(spark, sf0001).groupBy("zone_id").agg(F.sum("crime_count")).collect()
    assert dict(map(tuple, years)) == totals and totals


def test_rate_correlations(spark):
    rental = spark.createDataFrame(
        [(1, 10.0, 4.0, 1, 0), (2, 20.0, 4.0, 2, 0), (3, 40.0, 4.0, 9, 0), (4, 1.0, 1.0, 50, 50), (5, 1.0, 1.0, 9, 9)],
        "zone_id int, mean_price_range double, mean_rating_range double, crime_count long, felony_count long",
    )
    population = spark.createDataFrame([(1, 1000), (2, 1000), (3, 3000), (4, 0), (6, 10)], "zone_id long, population long")
    got = {(r[0], r[1]): (r[2], r[3]) for r in zone_plans.crime_rate_correlations(rental, population).collect()}
    expected = np.corrcoef([1, 2, 3], [10, 20, 40])[0, 1]
    assert got[("crimes_per_1000", "mean_price_range")] == (3, pytest.approx(expected))
    assert len(got) == 4 and sum(corr is None for _, corr in got.values()) == 3
    nobody = zone_plans.crime_rate_correlations(rental, population.limit(0)).collect()
    assert [(r["zones"], r["corr"]) for r in nobody] == [(0, None)] * 4


def test_correlation_with_a_constant_is_missing(spark):
    assert pearson_corr(spark.createDataFrame([(1, 5), (2, 5)], "a int, b int"), "a", "b").collect()[0][0] is None


def haversine(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def test_nearby_counts_match_all_pairs_anywhere_on_the_globe(spark):
    rng = random.Random(5)
    centres = [(40.7, -74.0), (89.999, 10.0), (0.0, 180.0), (0.0, -180.0), (-33.0, 0.0)]
    spot = lambda: tuple(c + rng.uniform(-0.008, 0.008) for c in rng.choice(centres))
    listings = [(i, *spot()) for i in range(120)] + [(900, None, -74.0), (901, float("nan"), 1.0), (902, 10.0, 10.0)]
    listings.append((903, *listings[0][1:]))
    crimes = [(*spot(), rng.randint(0, 1)) for _ in range(600)]
    crimes += [crimes[0]] * 50 + [(float("inf"), 1.0, 1)]
    points = spark.createDataFrame(listings, "id long, latitude double, longitude double")
    events = spark.createDataFrame(crimes, "latitude double, longitude double, felony int")
    near = counts_nearby(points, events, 500.0, {"n": F.lit(1), "felonies": F.col("felony")})
    got = {r["id"]: (r["n"], r["felonies"]) for r in near.collect()}
    for i, lat, lon in listings:
        found = []
        if lat is not None and math.isfinite(lat):
            found = [f for a, b, f in crimes if math.isfinite(a) and haversine((lat, lon), (a, b)) <= 500]
        assert got[i] == (len(found), sum(found)), (i, lat, lon)
    assert sum(n for n, _ in got.values()) > 100


@pytest.mark.parametrize("spread", [5.0, 900.0, 40_000.0])
def test_dense_events_are_mostly_counted_without_measuring(monkeypatch, spread):
    rng = np.random.default_rng(3)
    places = rng.uniform(-spread, spread, (20_300, 3)) + [3e6, -4e6, 4e6]
    places *= EARTH_RADIUS / np.linalg.norm(places, axis=1)[:, None]
    points, events = places[:300], places[300:]
    weights = rng.integers(0, 5, (len(events), 2))
    measured, plain = [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, a, b: measured.append(len(a)) or plain(how, a, b))
    got = sums_within(points, events, weights, 500.0)
    near = np.linalg.norm(points[:, None] - events[None], axis=2) <= 500.0
    assert (got == near.astype(np.int64) @ weights).all()
    assert sum(measured) <= near.sum() / 3 + 20 * len(points)


def test_points_of_a_busy_cube_are_dealt_to_several_tasks(spark):
    points = spark.range(2000).select("id", F.when(F.col("id") < 1900, 1).otherwise(2).alias("cube"))
    events = spark.range(50).select(F.col("id").alias("event"), (F.col("id") % 3 + 1).alias("cube"))
    seen, around = deal_busy_groups(points, events, ["cube"], 400)
    sizes = {(r["cube"], r["__part"]): r["count"] for r in seen.groupBy("cube", "__part").count().collect()}
    assert sum(sizes.values()) == 2000 and max(sizes.values()) < 600
    assert {part for cube, part in sizes if cube == 1} == set(range(5)) and sizes[2, 0] == 100
    met = seen.join(around, ["cube", "__part"]).select("id", "event")
    assert met.count() == met.distinct().count() == points.join(events, "cube").count()


def test_nearby_counts_of_a_busy_cube_are_whole(spark, monkeypatch):
    monkeypatch.setattr(nearby, "_POINTS_A_TASK", 40)
    points = spark.range(300).select("id", (40.7 + F.col("id") / 1e6).alias("latitude"), F.lit(-74.0).alias("longitude"))
    events = spark.range(500).select((40.7 + F.col("id") / 1e6).alias("latitude"), F.lit(-74.0).alias("longitude"))
    near = counts_nearby(points, events, 500.0, {"n": F.lit(1)}).collect()
    assert len(near) == 300 and {r["n"] for r in near} == {500}


def test_every_listing_has_nearby_counts(spark, odd_dir):
    rows = jobs.listing_nearby_crimes(spark, odd_dir).collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)) == read_listings(spark, odd_dir).select("id").distinct().count()
    assert all(0 <= r["felonies_nearby"] <= r["crimes_nearby"] for r in rows)


def strings_of(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return set(value) if isinstance(value, list) and all(isinstance(v, str) for v in value) else None


def test_amenities_against_a_plain_loop(spark, sf0001):
    raw = read_listings(spark, sf0001)
    odd = ['["Wifi", "Wifi", "caf\\u00e9 \\"x\\""]', "[]", " [ ] ", '["Wifi"] x', '["Wifi"]]', "[1, 2]", '["a", null]', "null",
           '{"a": 1}', '["a",]', "", None, '["a" "b"]', "['a']", '["a\\q"]', json.dumps(["Pool"] + ["long " * 20] * 3000)]
    one = raw.filter("price IS NOT NULL AND review_scores_rating > 1").limit(1)
    extra = one.drop("amenities").join(spark.createDataFrame([(t,) for t in odd], "amenities string"), how="cross")
    listings = raw.unionByName(extra.select(*raw.columns))
    from blockwise.plans.study import clean_listings

    rows = clean_listings(listings, keep=["amenities"]).select("amenities", "price_range", "rating_range").collect()
    kept = [(names, p, r) for t, p, r in rows if (names := strings_of(t)) is not None]
    got = {r["amenity"]: tuple(r)[1:] for r in amenity_effects(listings).collect()}
    assert set(got) == set().union(*(k[0] for k in kept))
    for name, (n, price, price_without, rating, rating_without) in got.items():
        inside = [k for k in kept if name in k[0]]
        outside = [k for k in kept if name not in k[0]]
        assert n == len(inside)
        for i, have, lack in ((1, price, price_without), (2, rating, rating_without)):
            assert have == pytest.approx(sum(k[i] for k in inside) / n)
            assert lack == (pytest.approx(sum(k[i] for k in outside) / len(outside)) if outside else None)
    assert amenity_effects(raw.limit(0)).count() == 0


def test_amenity_on_every_row_has_no_rows_without_it(spark, sf0001):
    raw = read_listings(spark, sf0001).withColumn("amenities", F.lit('["Wifi"]'))
    rows = amenity_effects(raw).collect()
    assert [(r["amenity"], r["price_without"], r["rating_without"]) for r in rows] == [("Wifi", None, None)]


def test_held_out_scores_match_numpy(spark):
    rng = np.random.default_rng(3)
    x, z = rng.normal(size=80), rng.normal(size=80)
    y = 3 * x - z + rng.normal(size=80)
    rows = [(float(a), float(b), float(c), i % 4 == 0) for i, (a, b, c) in enumerate(zip(x, z, y))]
    df = spark.createDataFrame(rows + [(None, 1.0, 1.0, True)], "x double, z double, y double, new boolean")
    got = {(r["target"], r["model"]): r for r in holdout_report(df, "new", [("y", "both", ["x", "z"]), ("y", "one", ["x"])]).collect()}
    test = np.arange(80) % 4 == 0
    for model, cols in (("both", [x, z]), ("one", [x])):
        a = np.column_stack([*cols, np.ones(80)])
        coef = np.linalg.lstsq(a[~test], y[~test], rcond=None)[0]
        rest = y - a @ coef
        r = got[("y", model)]
        assert (r["train_rows"], r["test_rows"]) == (60, 20)
        assert r["train_r2"] == pytest.approx(1 - np.sum(rest[~test] ** 2) / np.sum((y[~test] - y[~test].mean()) ** 2))
        assert r["test_rmse"] == pytest.approx(np.sqrt(np.mean(rest[test] ** 2)))


def test_held_out_scores_without_rows_or_with_a_constant_target(spark):
    df = spark.createDataFrame([(1.0, 5.0, False), (2.0, 5.0, False)], "x double, y double, new boolean")
    assert [tuple(r)[2:] for r in holdout_report(df, "new", [("y", "m", ["x"])]).collect()] == [(2, 0, None, None)]
    only_new = df.withColumn("new", F.lit(True))
    assert [tuple(r)[2:] for r in holdout_report(only_new, "new", [("y", "m", ["x"])]).collect()] == [(0, 2, None, None)]


def test_crime_predictive_value_splits_every_joined_row(spark, sf001):
    rows = jobs.crime_predictive_value(spark, sf001).collect()
    assert len(rows) == 4
    joined = jobs.joined_table(spark, sf001).dropna().count()
    assert all(r["train_rows"] + r["test_rows"] == joined and r["test_rows"] > 0 for r in rows)
    r2 = {(r["target"], r["model"]): r["train_r2"] for r in rows}
    for target in ("price_range", "rating_range"):
        assert r2[(target, "with_crime")] >= r2[(target, "without_crime")] - 1e-12

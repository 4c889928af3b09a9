"""Profiles on hand-built columns: medians, modes, deviations, distinct values."""

from __future__ import annotations

import pytest

from blockwise.operators.aggregates import approx_distinct_counts, distinct_counts
from blockwise.operators.profiling import profile_distinct, profile_table, running_counts


def stats(df, cols, **kw):
    return {(r[0], r[1], r[2]): r[3] for r in profile_table(df, cols, **kw).collect()}


def test_lower_median_and_mode(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "a int")
    s = stats(df, ["a"])
    assert s[("a", "median", None)] == 2.0
    assert s[("a", "mean", None)] == 2.5
    assert s[("a", "stddev", None)] == pytest.approx(1.2909944, abs=1e-7)
    assert s[("*", "count", None)] == 4.0


@pytest.mark.parametrize("blocks", [1, 3, 8, 50])
def test_running_counts_match_a_plain_cumulative_sum(spark, blocks):
    # one hot value carries a third of the rows; two columns share the table
    rows = [("a", float(v), 1 + v % 4) for v in range(-40, 60)]
    rows += [("a", 7.5, 300), ("b", 0.0, 2), ("b", 1e9, 1), ("b", -1e-9, 5)]
    vc = spark.createDataFrame(rows, "column string, num double, cnt long")
    got = {(r["column"], r["num"]): r["cum"] for r in running_counts(vc, blocks).collect()}
    expected = {}
    for column in ("a", "b"):
        total = 0
        for _, num, cnt in sorted(r for r in rows if r[0] == column):
            total += cnt
            expected[(column, num)] = total
    assert got == expected


def test_median_on_a_hot_value(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 9, 9, 9, 9, 9, 30, 40]], "a int")
    s = stats(df, ["a"])
    assert s[("a", "median", None)] == 9.0 and s[("a", "mode", None)] == 9.0


def test_mode_ignores_nulls_and_breaks_ties_low(spark):
    df = spark.createDataFrame([(3,), (3,), (1,), (1,), (None,), (None,), (None,)], "a int")
    s = stats(df, ["a"])
    assert s[("a", "mode", None)] == 1.0
    assert s[("*", "count", None)] == 7.0


def test_empty_and_single_values(spark):
    df = spark.createDataFrame([(None, 5), (None, None)], "a int, b int")
    s = stats(df, ["a", "b"])
    assert s[("a", "mean", None)] is None and s[("a", "median", None)] is None
    assert s[("b", "stddev", None)] is None and s[("b", "median", None)] == 5.0


def test_frequencies_and_top(spark):
    df = spark.createDataFrame(
        [("x", 1), ("y", 1), ("y", 0), ("z", None), ("w", 1), ("v", 1), ("u", 1)], "n string, f int"
    )
    s = stats(df, [], frequency_cols=["f"], top_col="n", top_k=3)
    assert s[("f", "frequency", "1")] == 5.0 and s[("f", "frequency", None)] == 1.0
    tops = sorted((k[2], v) for k, v in s.items() if k[1] == "top")
    assert tops == [("u", 1.0), ("v", 1.0), ("y", 2.0)]


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), (None, float("nan"))], "s string, d double")
    got = {r[0]: r[1] for r in distinct_counts(df).collect()}
    assert got == {"s": 2, "d": 2}
    prof = {(r[0], r[1], r[2]) for r in profile_distinct(df).collect()}
    assert ("s", "distinct_value", None) in prof and ("s", "distinct_value", "a") in prof


def test_approx_distinct_close_to_exact(spark, sf001):
    from blockwise.sources.tables import read_complaints

    raw = read_complaints(spark, sf001)
    exact = {r[0]: r[1] for r in distinct_counts(raw).collect()}
    approx = {r[0]: r[1] for r in approx_distinct_counts(raw).collect()}
    for c, n in exact.items():
        if n < 20:
            assert abs(approx[c] - n) <= 1, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, c


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    import math

    from blockwise.plans import jobs

    clean = jobs._clean_listings_df(spark, sf001)
    got = {(r["column"], r["p"]): r["value"] for r in jobs.approx_listing_quantiles(spark, sf001).collect()}
    for c in jobs.LISTING_NUMERIC:
        values = sorted(float(r[0]) for r in clean.select(c).collect() if r[0] is not None)
        n = len(values)
        for p in jobs.QUANTILE_PROBS:
            v = got[(c, p)]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (c, p, v)
            target = math.ceil(p * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (c, p)


def test_column_medians_and_modes_match_the_single_task_aggregates(spark):
    import datetime
    from decimal import Decimal

    from pyspark.sql import functions as F

    from blockwise.operators.aggregates import column_medians, column_modes

    rows = [
        (i % 7, (2**60) + (i % 5), float(i % 11) / 3, Decimal(i % 9) / 4,
         datetime.date(2020, 1, 1 + i % 13), f"s{i % 4}", None)
        for i in range(200)
    ]
    rows += [(3, 2**60, 0.5, Decimal("1.25"), datetime.date(2020, 1, 2), "s9", None)] * 100
    rows += [(None,) * 7] * 5
    schema = "a int, b long, c double, d decimal(10,4), e date, s string, z int"
    df = spark.createDataFrame(rows, schema)
    numeric = ["a", "c", "d", "z"]
    expected_median = df.agg(
        *[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)").cast(df.schema[c].dataType).alias(c)
          for c in numeric]
    ).collect()[0]
    assert column_medians(df, numeric).collect()[0] == expected_median
    # longs past 2**53: the built-in ranks them as doubles, so check by hand
    longs = sorted(r[1] for r in rows if r[1] is not None)
    assert column_medians(df, ["b"]).collect()[0][0] == longs[(len(longs) - 1) // 2] == 2**60 + 1
    everything = numeric + ["e", "s"]
    expected_mode = df.agg(*[F.mode(c, deterministic=True).alias(c) for c in everything]).collect()[0]
    assert column_modes(df, everything).collect()[0] == expected_mode
    empty = df.limit(0)
    assert column_medians(empty, ["a", "c"]).collect()[0] == (None, None)
    assert column_modes(empty, ["s"]).collect()[0] == (None,)

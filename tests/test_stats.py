"""Least squares and correlation against NumPy on small and real rows."""

from __future__ import annotations

import numpy as np
import pytest

from blockwise.operators.stats import corr_matrix, ols_report, pearson_corr
from blockwise.plans import jobs


def test_ols_small_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0)], "x double, y double")
    got = {r["term"]: r["value"] for r in ols_report(df, "y", ["x"]).collect()}
    assert got["x"] == pytest.approx(2.5, abs=1e-9)
    assert got["intercept"] == pytest.approx(-0.666667, abs=1e-6)
    assert got["rmse"] == pytest.approx(0.235702, abs=1e-6)
    assert got["r2"] == pytest.approx(0.986842, abs=1e-6)


def test_ols_drops_rows_with_nulls(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0), (None, 100.0), (4.0, None)], "x double, y double")
    got = {r["term"]: r["value"] for r in ols_report(df, "y", ["x"]).collect()}
    assert got["x"] == pytest.approx(2.5, abs=1e-9)


@pytest.mark.parametrize(
    "job, label, corrected",
    [("ols_rating", "rating_range", False), ("ols_price", "price_range", False), ("ols_rating_corrected", "rating_range", True)],
)
def test_regressions_match_numpy(spark, sf001, job, label, corrected):
    feats = jobs.OLS_FEATURES[label]
    joined = jobs.joined_table(spark, sf001, corrected)
    rows = joined.select(label, *feats).dropna().collect()
    y = np.array([r[0] for r in rows], dtype=float)
    x = np.array([list(r[1:]) for r in rows], dtype=float)
    a = np.column_stack([x, np.ones(len(x))])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    resid = y - a @ coef
    rmse = np.sqrt(np.mean(resid**2))
    r2 = 1 - np.sum(resid**2) / np.sum((y - y.mean()) ** 2)
    got = {r["term"]: r["value"] for r in getattr(jobs, job)(spark, sf001).collect()}
    assert got["rmse"] == pytest.approx(rmse, rel=1e-6)
    assert got["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)
    fitted = np.array([got[f] for f in feats] + [got["intercept"]])
    assert np.sqrt(np.mean((y - a @ fitted) ** 2)) == pytest.approx(rmse, rel=1e-6)


def test_pearson_reads_null_as_zero(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 7), (None, 9)], "a int, b int")
    assert pearson_corr(df, "a", "b").collect()[0][0] == pytest.approx(-0.166091, abs=1e-6)


def test_constant_column_gives_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a int, b int")
    cells = {(r[0], r[1]): r[2] for r in corr_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "a")] == 1.0
    assert cells[("a", "b")] is None and cells[("b", "b")] is None


def test_matrix_laws_and_numpy(spark, sf001):
    cols = jobs.CORRELATION_COLUMNS
    cells = {(r[0], r[1]): r[2] for r in jobs.correlation_matrix(spark, sf001).collect()}
    assert len(cells) == 81
    rows = jobs.joined_table(spark, sf001).select(*cols).fillna(0).collect()
    m = np.corrcoef(np.array([list(r) for r in rows], dtype=float), rowvar=False)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            assert cells[(a, b)] == cells[(b, a)]
            assert abs(cells[(a, b)]) <= 1.0
            assert cells[(a, b)] == pytest.approx(m[i, j], abs=1e-9)
        assert cells[(a, a)] == 1.0

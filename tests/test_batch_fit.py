"""Fits from stored batch sums against fits of all rows; made-up rows unless they come from the tables."""

from __future__ import annotations

import numpy as np
import pytest

from blockwise.operators.batch_fit import fit_from_sums, product_sums, record_sums, stored_sums, withdraw_batches
from blockwise.operators.stats import ols_report
from blockwise.plans import jobs


def values(report):
    return {r["term"]: r["value"] for r in report.collect()}


def test_any_order_of_batches_equals_a_full_fit(spark, tmp_out):
    rng = np.random.default_rng(8)
    rows = [(b, float(x), int(z), round(float(2 * x - z + 1e5 + rng.normal()), 4)) for b in "abcd" for x, z in zip(rng.integers(0, 90, 50), rng.integers(0, 9, 50))]
    frame = spark.createDataFrame([*rows, ("a", None, 1, 5.0)], "batch string, x double, z int, y double")
    sums = product_sums(frame, "batch", ["x", "z", "y"])
    for n, order in enumerate(("abcd", "dbca")):
        path = f"{tmp_out}/{n}"
        for batch in order:
            record_sums(spark, path, sums.where(f"batch = '{batch}'"))
        record_sums(spark, path, sums.where("batch = 'b'"))  # the same batch again changes nothing
        got = values(fit_from_sums(stored_sums(spark, path), "y", ["x", "z"]))
        assert got == pytest.approx(values(ols_report(frame, "y", ["x", "z"])), rel=1e-6)
        withdraw_batches(spark, path, ["c"])
        got = values(fit_from_sums(stored_sums(spark, path), "y", ["x", "z"]))
        assert got == pytest.approx(values(ols_report(frame.where("batch <> 'c'"), "y", ["x", "z"])), rel=1e-6)


def test_no_batches(spark, tmp_out):
    assert set(values(fit_from_sums(stored_sums(spark, f"{tmp_out}/none"), "y", ["x"])).values()) == {None}


def test_scrapes_add_up_to_the_full_regression(spark, sf001):
    first, again = (values(jobs.current_rating_fit(spark, sf001)) for _ in range(2))
    assert first == again == pytest.approx(values(jobs.ols_rating(spark, sf001)), rel=1e-6, abs=1e-9)

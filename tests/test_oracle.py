"""Every query with a DuckDB statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from blockwise.plans import jobs
from blockwise.plans.oracle import oracle_queries
from oracle_compare import diff_rows, duck_connection

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_sf001(spark, sf001, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    expected = duck_connection(sf001).execute(SQL[name]).fetchall()
    assert diff_rows(rows, expected) == []


@pytest.mark.parametrize(
    "name",
    [n for n in sorted(SQL) if not n.startswith("stream_")],
)
def test_matches_duckdb_odd_rows(spark, odd_dir, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    expected = duck_connection(odd_dir).execute(SQL[name]).fetchall()
    assert diff_rows(rows, expected) == []


def test_every_statement_names_a_job():
    for name in SQL:
        assert callable(getattr(jobs, name, None)), name

"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb

TABLES = ("complaints", "listings", "precinct_areas", "zones")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """In-memory DuckDB with one view per input table."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row: Iterable) -> tuple:
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_rows(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 10) -> list[str]:
    """Differences between two row multisets, ignoring order; empty when equal."""
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
        sa = {_key(r) for r in a}
        sb = {_key(r) for r in b}
        problems += [f"only spark: {r}" for r in sorted(sa - sb)[:limit]]
        problems += [f"only duckdb: {r}" for r in sorted(sb - sa)[:limit]]
        return problems
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != duckdb {rb}")
            if len(problems) >= limit:
                break
    return problems

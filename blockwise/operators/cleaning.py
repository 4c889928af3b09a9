"""Cleaning helpers: column names and missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace every space in a column name with ``_``."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def not_missing(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """Predicate: no null in ``cols`` (all columns by default) and no NaN in doubles."""
    names = list(cols) if cols is not None else df.columns
    types = dict(df.dtypes)
    conds = []
    for c in names:
        cond = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    out = F.lit(True)
    for cond in conds:
        out = out & cond
    return out

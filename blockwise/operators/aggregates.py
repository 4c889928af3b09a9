"""Grouped aggregations, sorts and top-k.

All groupings use Spark's two-phase hash aggregation, so a hot key is
combined on the map side before the shuffle and never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwise.operators.profiling import running_counts


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``rows``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def conditional_counts(
    df: DataFrame,
    key: str | Sequence[str],
    flag: str,
    zero_name: str = "non_felony_crimes",
    one_name: str = "felony_crimes",
) -> DataFrame:
    """Per group, the number of rows whose ``flag`` is 0 and 1 (none gives 0)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.count_if(F.col(flag) == 0).alias(zero_name),
        F.count_if(F.col(flag) == 1).alias(one_name),
    )


def regroup_sum(df: DataFrame, key: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Sum earlier counts under a new key, keeping the column names."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def _per_value_counts(df: DataFrame, cols: Sequence[str]) -> list[DataFrame]:
    """Counts per distinct non-null value, ``column, num, cnt``, one frame per
    column type so every value keeps its own type and order.  Repeated
    values combine map-side, so a hot value is one row before the shuffle."""
    types: dict[str, list[str]] = {}
    for c in cols:
        types.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    frames = []
    for group in types.values():
        items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("num")) for c in group])
        frames.append(
            df.select(F.inline(items))
            .filter(F.col("num").isNotNull())
            .groupBy("column", "num")
            .agg(F.count(F.lit(1)).alias("cnt"))
        )
    return frames


def _one_row(df: DataFrame, found: list[DataFrame], cols: Sequence[str]) -> DataFrame:
    """Turn ``column, value`` rows (value as text) into one row, one column per
    name in the column's own type; a column with no value is null."""
    long = found[0]
    for f in found[1:]:
        long = long.unionByName(f)
    wide = long.groupBy().pivot("column", list(cols)).agg(F.first("value"))
    return wide.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in cols])


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact lower median of each column: the smallest value with at least
    half of the non-null values at or below it (1, 2, 3, 4 gives 2).

    Found from a distributed running count over the per-value counts, so no
    task holds a whole column's values.
    """
    blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    found = []
    for vc in _per_value_counts(df, cols):
        totals = vc.groupBy("column").agg(F.sum("cnt").alias("n"))
        running = running_counts(vc, blocks).join(F.broadcast(totals), "column")
        found.append(
            running.groupBy("column").agg(
                F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("num"))).cast("string").alias("value")
            )
        )
    return _one_row(df, found, cols)


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value of each column; ties go to the smallest.

    A two-phase aggregation over the per-value counts: each task keeps one
    candidate per column, so no task holds a whole column's values.
    """
    found = [
        vc.groupBy("column").agg(
            F.min_by(F.col("num"), F.struct(-F.col("cnt"), F.col("num"))).cast("string").alias("value")
        )
        for vc in _per_value_counts(df, cols)
    ]
    return _one_row(df, found, cols)


def _as_text_items(df: DataFrame, cols: Sequence[str]) -> Column:
    """An array of (column, item-as-text) structs, one per named column."""
    return F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("item"))
            for c in cols
        ]
    )


def unpivot_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form ``(column, item)`` with every value cast to text (null stays null)."""
    return df.select(F.inline(_as_text_items(df, cols)))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency table per column, null counted as its own value.

    Columns ``column, item, row_count``, most frequent first.  One scan and
    one shuffle for all columns; the partial aggregation collapses repeated
    values before the shuffle.
    """
    long = unpivot_text(df, cols)
    counts = long.groupBy("column", "item").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.col("row_count").desc(), "column", "item")


def distinct_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct values of every column as text, null included as a value."""
    names = list(cols) if cols is not None else df.columns
    return unpivot_text(df, names).distinct()


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct values per column, null counted as one value."""
    return (
        distinct_values(df, cols)
        .groupBy("column")
        .agg(F.count(F.lit(1)).cast("long").alias("distinct_count"))
    )


def approx_distinct_counts(
    df: DataFrame, cols: Sequence[str] | None = None, lg_config_k: int = 14
) -> DataFrame:
    """Sketch estimate of each column's distinct count, null counted as a value.

    One pass with a DataSketches HLL sketch per column (``2**lg_config_k``
    buckets, about 0.8% standard error at the default); sketch memory does
    not grow with the data, and partial sketches merge across partitions.
    Values are hashed as text, so doubles compare by their exact value.
    Columns ``column, approx_distinct_count``.
    """
    names = list(cols) if cols is not None else df.columns
    types = dict(df.dtypes)
    cells = []
    for c in names:
        v = F.col(c) if types[c] in ("string", "int", "bigint", "binary") else F.col(c).cast("string")
        est = F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_config_k))
        has_null = F.max(F.col(c).isNull().cast("int"))
        cells.append(
            F.struct(
                F.lit(c).alias("column"),
                (est + has_null).cast("double").alias("approx_distinct_count"),
            )
        )
    return df.agg(F.array(*cells).alias("cols")).select(F.inline("cols"))


def decimal_mean(c: Column | str, scale: int = 10) -> Column:
    """Mean of a fractional column summed exactly in decimal, as a double.

    A double sum depends on the order rows arrive in, so means of bucketed
    values such as 4.575 could round either way between runs.  Values are
    cast to ``decimal(38, scale)`` (exact for bucket values with at most
    ``scale`` places), summed exactly, and the mean is converted once.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.avg(x.cast(f"decimal(38,{scale})")).cast("double")


def sort_small(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort a result whose size is bounded (one row per bucket or flag value).

    The rows are shuffled into one partition and sorted there, which skips
    the sampling job and range shuffle of a global sort.  The shuffle (rather
    than a coalesce) keeps the work before it - typically the final
    aggregation - spread over all tasks.  Only for outputs bounded by a key
    domain, never for tables that grow with the data.
    """
    return df.repartition(1).sortWithinPartitions(*cols)


def top_k_values(df: DataFrame, col: str, k: int = 5, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent values of ``col``; ties by value ascending.

    Planned as a partial-and-final count followed by a top-k that never
    sorts the whole table.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(k)


def ranked_top_k(df: DataFrame, col: str, k: int = 5, count_name: str = "count") -> DataFrame:
    """:func:`top_k_values` with a distinct 1-based ``rank`` column."""
    top = top_k_values(df, col, k, count_name)
    # The frame has at most k rows here, so a global window is cheap.
    w = Window.orderBy(F.col(count_name).desc(), F.col(col).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col, count_name)

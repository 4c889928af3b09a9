"""Table profiles in long form ``(column, statistic, item, value)``.

A profile is computed from one scan: every profiled column is unpivoted into
``(column, value)`` pairs and counted per distinct value with a two-phase
aggregation.  The count table (one row per distinct value per column) is
written once, and every statistic - row count, mean, lower median, mode, sample
standard deviation, frequencies and top values - is derived from what was
written, so the input is never read a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockwise.runtime import written_once

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType(), False),
        T.StructField("statistic", T.StringType(), False),
        T.StructField("item", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)

_ALL = "*"


def _item(column: str, num: Column | None, text: Column | None) -> Column:
    return F.struct(
        F.lit(column).alias("column"),
        (num if num is not None else F.lit(None)).cast("double").alias("num"),
        (text if text is not None else F.lit(None)).cast("string").alias("txt"),
    )


def value_count_table(
    df: DataFrame,
    numeric_cols: Sequence[str] = (),
    text_cols: Sequence[str] = (),
) -> DataFrame:
    """Counts per distinct value: columns ``column, num, txt, cnt``.

    Numeric columns fill ``num``; text (frequency) columns fill ``txt``.  A
    ``'*'`` entry carries the total row count.  Repeated rows count each
    time; nulls form their own group.
    """
    items = [_item(_ALL, None, None)]
    items += [_item(c, F.col(c), None) for c in numeric_cols]
    items += [_item(c, None, F.col(c)) for c in text_cols]
    return (
        df.select(F.inline(F.array(*items)))
        .groupBy("column", "num", "txt")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def _rows(df: DataFrame, statistic: Column | str, item: Column, value: Column) -> DataFrame:
    stat = F.lit(statistic) if isinstance(statistic, str) else statistic
    return df.select(
        F.col("column").cast("string").alias("column"),
        stat.cast("string").alias("statistic"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
    )


def count_rows(vc: DataFrame) -> DataFrame:
    """The ``('*', 'count', null, rows)`` row."""
    total = vc.filter(F.col("column") == _ALL)
    return _rows(total, "count", F.lit(None), F.col("cnt"))


def running_counts(vc: DataFrame, blocks: int) -> DataFrame:
    """Running count per column in value order, as a distributed prefix sum.

    ``vc`` holds ``column, num, cnt`` with one row per distinct non-null
    value.  The rows are range-partitioned on ``(column, num)`` into
    ``blocks`` contiguous blocks; each block computes its local running count
    and its total, and a block's offset is the sum of the totals of the
    blocks before it.  The offsets table holds at most one row per block per
    column, so it is broadcast; no task ever holds a whole column.
    Adds ``cum``: the count of values at or below ``num``.
    """
    # written, because two uses of a range shuffle may sample different bounds
    ranged = written_once(
        vc.repartitionByRange(blocks, "column", "num").withColumn("block", F.spark_partition_id()), "value-blocks"
    )
    totals = ranged.groupBy("column", "block").agg(F.sum("cnt").alias("block_cnt"))
    earlier = Window.partitionBy("column").orderBy("block")
    offsets = totals.select(
        "column",
        "block",
        (F.sum("block_cnt").over(earlier) - F.col("block_cnt")).alias("before"),
    )
    local = Window.partitionBy("column", "block").orderBy("num").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        ranged.withColumn("local_cum", F.sum("cnt").over(local))
        .join(F.broadcast(offsets), ["column", "block"])
        .select("column", "num", "cnt", (F.col("before") + F.col("local_cum")).alias("cum"))
    )


def numeric_stats(vc: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """mean, lower median, mode and sample stddev per numeric column.

    Statistics skip nulls; a column with only nulls gets null statistics.
    Works on the value-count table.  Count and exact decimal sum come from a
    grouped aggregate (one row per profiled column, so it is broadcast back);
    the median comes from a distributed running count (``running_counts``),
    so a column with billions of distinct values is never sorted in one task.
    """
    cols = list(numeric_cols)
    part = vc.filter(F.col("column").isin(cols))
    valid = F.col("num").isNotNull()
    cnt = F.when(valid, F.col("cnt"))
    totals = part.groupBy("column").agg(
        F.sum(cnt).alias("n"),
        # exact decimal sum, so the mean does not depend on row order
        F.sum(F.col("num").cast("decimal(38,10)") * cnt).cast("double").alias("s"),
    ).select("column", "n", (F.col("s") / F.col("n")).alias("mean"))
    blocks = int(vc.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    running = running_counts(part.filter(valid).select("column", "num", "cnt"), blocks)
    per_value = running.join(F.broadcast(totals), "column")
    found = per_value.groupBy("column").agg(
        F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("num"))).alias("median"),
        # mode: highest count, then the smallest value
        F.min_by(F.col("num"), F.struct(-F.col("cnt"), F.col("num"))).alias("mode"),
        F.sum(F.col("cnt") * (F.col("num") - F.col("mean")) ** 2).alias("ss"),
    )
    stats = totals.join(F.broadcast(found), "column", "left")
    stddev = F.when(F.col("n") >= 2, F.sqrt(F.col("ss") / (F.col("n") - 1)))
    long = stats.select(
        "column",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("statistic"), value.cast("double").alias("value"))
                    for name, value in (
                        ("mean", F.col("mean")),
                        ("median", F.col("median")),
                        ("mode", F.col("mode")),
                        ("stddev", stddev),
                    )
                ]
            )
        ),
    )
    return _rows(long, F.col("statistic"), F.lit(None), F.col("value"))


def frequencies(vc: DataFrame, cols: Sequence[str], statistic: str = "frequency") -> DataFrame:
    """One row per distinct value of each column: item the value, value its count."""
    part = vc.filter(F.col("column").isin(list(cols)))
    return _rows(part, statistic, F.col("txt"), F.col("cnt"))


def top_values(vc: DataFrame, col: str, k: int = 5, statistic: str = "top") -> DataFrame:
    """The ``k`` most frequent non-null values of ``col``; ties by value ascending."""
    part = vc.filter((F.col("column") == col) & F.col("txt").isNotNull())
    top = part.orderBy(F.col("cnt").desc(), F.col("txt").asc()).limit(k)
    return _rows(top, statistic, F.col("txt"), F.col("cnt"))


def profile_table(
    df: DataFrame,
    numeric_cols: Sequence[str],
    frequency_cols: Sequence[str] = (),
    top_col: str | None = None,
    top_k: int = 5,
) -> DataFrame:
    """Row count, numeric statistics, flag frequencies and top values in one frame."""
    text_cols = list(frequency_cols) + ([top_col] if top_col else [])
    vc = written_once(value_count_table(df, numeric_cols, text_cols), "value-counts")
    parts = [count_rows(vc), numeric_stats(vc, numeric_cols)]
    if frequency_cols:
        parts.append(frequencies(vc, frequency_cols))
    if top_col:
        parts.append(top_values(vc, top_col, top_k))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_distinct(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Row count, distinct count and distinct values of every column.

    Values are compared as text (case, spaces and accents count) and null
    counts as one value.  Rows: ``('*', 'count', null, rows)``, per column
    ``(c, 'distinct_count', null, k)`` and ``(c, 'distinct_value', v, null)``.
    """
    names = list(cols) if cols is not None else df.columns
    vc = written_once(value_count_table(df, (), names), "value-counts")
    per_value = vc.filter(F.col("column") != _ALL)
    counts = per_value.groupBy("column").agg(F.count(F.lit(1)).alias("k"))
    return (
        count_rows(vc)
        .unionByName(_rows(counts, "distinct_count", F.lit(None), F.col("k")))
        .unionByName(_rows(per_value, "distinct_value", F.col("txt"), F.lit(None)))
    )

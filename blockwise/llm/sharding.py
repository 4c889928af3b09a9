"""Shuffle a table into shards by a permutation of its row numbers.

Rows are numbered in the order of their keys.  A Feistel network over two digits whose
product just covers the table turns a row number into a place; a place beyond the table
goes through the network again (cycle walking), so the table's own numbers are permuted.
Place ``p`` is slot ``p div shards`` of shard ``p mod shards``.  The shuffle is the same for
the same rows and seed however they are partitioned, the place of a row follows from its
number alone, and shard sizes differ by one row at most.

Defined cases: rows without a key come first; rows with equal keys are numbered in any
order; texts play no part beyond their hash, so null, empty and very long ones are like
others; an empty table has no places; the input's columns are carried in one struct,
whatever they are called.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.llm.tables import materialise

ROUNDS = 4
# monotonically_increasing_id: partition number above, row within the partition below.
_ROW_BITS = 33


def number_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``row, number``: every row as a struct, and its rank (from 0) by the SQL expressions of ``order``."""
    names = [f"k{i}" for i in range(len(order))]
    # the last key deals rows with equal keys over several tasks
    keyed = rows.select(F.struct("*").alias("row"), *(F.expr(e).alias(n) for e, n in zip(order, names)), F.monotonically_increasing_id().alias("tie"))
    placed = keyed.repartitionByRange(*names, "tie").sortWithinPartitions(*names, "tie").select("row", F.monotonically_increasing_id().alias("at"))
    written = materialise(placed, "ordered-rows").withColumn("part", F.shiftright("at", _ROW_BITS))
    sizes = written.groupBy("part").count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition
    offsets = F.broadcast(sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    return written.join(offsets, "part").select("row", (F.col("offset") + F.col("at").bitwiseAND((1 << _ROW_BITS) - 1)).alias("number"))


class RowShuffle:
    """The permutation of the numbers 0 to ``rows`` - 1 for one ``seed``."""

    def __init__(self, spark: SparkSession, rows: int, seed: int = 0):
        self.rows, self._seed = rows, seed
        self._high = math.isqrt(max(rows, 1) - 1) + 1
        self._low = -(-max(rows, 1) // self._high)
        # Fewer than sqrt(rows) numbers lie beyond the table.  Those still beyond it after a
        # walk shrink in number until only cycles are left that no row ever enters.
        beyond = spark.range(rows, self._high * self._low).toDF("place")
        left, self._walks = beyond.count(), -1
        before = None
        while left != before:
            before, self._walks = left, self._walks + 1
            beyond = beyond.select(self._network(F.col("place")).alias("place")).where(F.col("place") >= rows)
            left = beyond.count()

    def _network(self, number: Column) -> Column:
        """One pass: each digit in turn moves by a hash of the other."""

        def moved(digit: Column, other: Column, turn: Column, size: int) -> Column:
            return (digit + F.pmod(F.xxhash64(other, turn, F.lit(self._seed)), F.lit(size))) % size

        def turned(digits: Column, turn: Column) -> Column:
            high = moved(digits["high"], digits["low"], turn, self._high)
            return F.struct(high.alias("high"), moved(digits["low"], high, turn, self._low).alias("low"))

        start = F.struct(F.floor(number / self._low).alias("high"), (number % self._low).alias("low"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned, lambda d: d["high"] * self._low + d["low"])

    def place(self, number: Column) -> Column:
        """Where the row with this ``number`` goes."""
        place = self._network(number)
        if not self._walks:
            return place
        walks = F.sequence(F.lit(1), F.lit(self._walks))
        return F.aggregate(walks, place, lambda at, _: F.when(at < self.rows, at).otherwise(self._network(at)))


def shuffle_into_shards(rows: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """``row, number, shard, slot`` for every row; slots count from 0 without a gap in every shard."""
    numbered = number_rows(rows, order)
    place = RowShuffle(rows.sparkSession, numbered.count(), seed).place(F.col("number"))
    return numbered.select("row", "number", place.alias("place")).select(
        "row", "number", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``row, shard, slot`` as Parquet, one folder per shard, its files and their rows in slot order."""
    order = ["shard", "slot"]
    sharded.repartitionByRange(*order).sortWithinPartitions(*order).select("row", *order).write.partitionBy("shard").parquet(path)

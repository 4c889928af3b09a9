"""Least squares kept current batch by batch.

A fit needs no more of its rows than the sums of all products of two columns.  Those sums are
stored per batch, in decimal and therefore exactly: a new batch is added, and a wrong one
withdrawn, without reading any other rows, and the order of batches changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.operators.stats import TERM_SCHEMA
from blockwise.runtime import path_exists

_STORED = "batch string, version long, sums array<decimal(38,8)>"


def product_sums(rows: DataFrame, batch: str, columns: Sequence[str]) -> DataFrame:
    """``batch, sums``: per batch, the sum of every product of two of 1 and ``columns``, row by row of that table.

    Values count to four decimal places; rows with a null in any of the columns are left out.
    """
    values = [F.lit(1).cast("decimal(18,4)"), *(F.col(c).cast("decimal(18,4)") for c in columns)]
    sums = F.array(*(F.sum(x * y).cast("decimal(38,8)") for x in values for y in values))
    return rows.na.drop(subset=list(columns)).groupBy(F.col(batch).cast("string").alias("batch")).agg(sums.alias("sums"))


def stored_sums(spark: SparkSession, path: str) -> DataFrame:
    """``batch, version, sums`` of the batches in force at ``path``: for each, what was recorded last."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], _STORED)
    last = spark.read.schema(_STORED).parquet(path).groupBy("batch").agg(F.max(F.struct("version", "sums")).alias("last"))
    return last.select("batch", "last.*").where("sums is not null")


def record_sums(spark: SparkSession, path: str, sums: DataFrame) -> None:
    """Add batches to the table at ``path``, or replace those of the same name."""
    version = 0
    if path_exists(spark, path):
        version = (spark.read.schema(_STORED).parquet(path).agg(F.max("version")).first()[0] or 0) + 1
    # one row per batch
    sums.select("batch", F.lit(version).cast("long").alias("version"), "sums").coalesce(1).write.mode("append").parquet(path)


def withdraw_batches(spark: SparkSession, path: str, batches: Sequence[str]) -> None:
    """Take the rows of the named batches out of the fit."""
    gone = spark.createDataFrame([(b,) for b in batches], "batch string")
    record_sums(spark, path, gone.withColumn("sums", F.lit(None).cast("array<decimal(38,8)>")))


def fit_from_sums(sums: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Coefficients, intercept, RMSE and R² as ``(term, value)`` rows, from sums over ``[*features, label]``.

    Linearly dependent features share their effect.  Without rows every value is null, and R² is for a constant label.
    """
    width = len(features) + 2
    totals = sums.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    table = [[Fraction(0)] * width for _ in range(width)]
    for r in totals:
        table[r["at"] // width][r["at"] % width] = Fraction(r["value"])
    n, terms = table[0][0], [*features, "intercept", "rmse", "r2"]
    if not n:
        return sums.sparkSession.createDataFrame([(t, None) for t in terms], TERM_SCHEMA)
    means = [s / n for s in table[0]]
    # products about the means, exact until they become doubles
    centred = np.array([[float(table[i][j] - means[i] * table[0][j]) for j in range(1, width)] for i in range(1, width)])
    scale = np.sqrt(np.where(np.diag(centred)[:-1] > 0, np.diag(centred)[:-1], 1.0))
    weights = np.linalg.lstsq(centred[:-1, :-1] / np.outer(scale, scale), centred[:-1, -1] / scale, rcond=1e-12)[0] / scale
    total = float(centred[-1, -1])
    residual = max(0.0, float(total - 2 * weights @ centred[:-1, -1] + weights @ centred[:-1, :-1] @ weights))
    intercept = float(means[-1]) - float(weights @ np.array([float(m) for m in means[1:-1]]))
    values = [*map(float, weights), intercept, (residual / float(n)) ** 0.5, 1 - residual / total if total else None]
    return sums.sparkSession.createDataFrame(list(zip(terms, values)), TERM_SCHEMA)

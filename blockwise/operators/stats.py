"""Least squares and correlation.

Both are distributed aggregations: MLlib's normal-equation solver sums the
Gram matrix across partitions and solves the small system on the driver, and
the correlation matrix is two passes of plain sums (means, then centred
cross products).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERM_SCHEMA = T.StructType(
    [T.StructField("term", T.StringType(), False), T.StructField("value", T.DoubleType(), True)]
)


def fit_ols(df: DataFrame, label: str, features: Sequence[str]):
    """Fit ordinary least squares with an intercept and no regularisation.

    Rows with a null in the label or any feature are left out.  Returns the
    fitted ``PipelineModel``; its last stage is the ``LinearRegressionModel``.
    """
    cols = [label, *features]
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error"),
            LinearRegression(
                featuresCol="features",
                labelCol=label,
                fitIntercept=True,
                regParam=0.0,
                elasticNetParam=0.0,
                standardization=False,
                solver="normal",
            ),
        ]
    )
    return pipeline.fit(data)


def ols_report(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Coefficients, intercept, training RMSE and R² as ``(term, value)`` rows.

    RMSE divides the residual sum of squares by the row count; R² is one
    minus residual over total sum of squares about the label mean.  There is
    no holdout.
    """
    # The solver and its summary pass over the data several times; keep the
    # nine numeric columns (spilling to disk if needed) instead of running
    # the upstream plan again for every pass.
    cols = [label, *features]
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_ols(data, label, features).stages[-1]
        summary = model.summary
        rows = [(f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
        rows.append(("intercept", float(model.intercept)))
        rows.append(("rmse", float(summary.rootMeanSquaredError)))
        rows.append(("r2", float(summary.r2)))
    finally:
        data.unpersist()
    return df.sparkSession.createDataFrame(rows, TERM_SCHEMA)


HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("train_rows", T.LongType(), False),
        T.StructField("test_rows", T.LongType(), False),
        T.StructField("train_r2", T.DoubleType(), True),
        T.StructField("test_rmse", T.DoubleType(), True),
    ]
)


def holdout_report(
    df: DataFrame, held_out: str, models: Sequence[tuple[str, str, Sequence[str]]]
) -> DataFrame:
    """Fit each ``(target, name, features)`` model and score it on rows it never saw.

    Rows whose ``held_out`` flag is true are the test rows, all others the
    training rows; rows with a null in any column in use are left out of both.
    ``train_r2`` is null for a constant target and ``test_rmse`` without test
    rows; both are null without training rows.  All models are scored in one
    pass over the data.
    """
    cols = sorted({c for target, _, features in models for c in (target, *features)})
    data = (
        df.select(F.col(held_out).alias("__test"), *[F.col(c).cast("double").alias(c) for c in cols])
        .na.drop()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    test = F.col("__test")
    try:
        train = data.filter(~test)
        sizes = data.agg(F.count_if(~test).alias("train"), F.count_if(test).alias("test")).collect()[0]
        if not sizes["train"]:
            rows = [(target, name, 0, sizes["test"], None, None) for target, name, _ in models]
            return df.sparkSession.createDataFrame(rows, HOLDOUT_SCHEMA)
        scores = []
        for i, (target, _, features) in enumerate(models):
            fitted = fit_ols(train, target, features).stages[-1]
            predicted = F.lit(float(fitted.intercept))
            for feature, weight in zip(features, fitted.coefficients.toArray()):
                predicted = predicted + F.lit(float(weight)) * F.col(feature)
            squared = (F.col(target) - predicted) ** 2
            scores += [
                F.avg(F.when(~test, squared)).alias(f"residual{i}"),
                F.var_pop(F.when(~test, F.col(target))).alias(f"total{i}"),
                F.avg(F.when(test, squared)).alias(f"test{i}"),
            ]
        found = data.agg(*scores).collect()[0]
    finally:
        data.unpersist()
    rows = []
    for i, (target, name, _) in enumerate(models):
        total, unseen = found[f"total{i}"], found[f"test{i}"]
        r2 = 1.0 - found[f"residual{i}"] / total if total else None
        rmse = None if unseen is None else math.sqrt(unseen)
        rows.append((target, name, sizes["train"], sizes["test"], r2, rmse))
    return df.sparkSession.createDataFrame(rows, HOLDOUT_SCHEMA)


def _filled(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def safe_corr(x: Column, y: Column) -> Column:
    # covariance over the product of deviations; a constant column gives a
    # zero divisor and so null, where the built-in corr would fail in ANSI
    # mode.
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    # rounding can push a perfect correlation a hair past 1; greatest and least
    # skip nulls, so a missing correlation is kept apart
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pearson_corr(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson correlation of two columns with nulls read as 0.

    One row, column ``corr``; null when either column is constant.
    """
    x, y = _filled(a), _filled(b)
    return df.agg(safe_corr(x, y).alias("corr"))


def correlation_lines(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn ``col_a, col_b, corr`` cells into one line per name, in order, in one partition."""
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("col_a"))
    return (
        cells.groupBy("col_a")
        .pivot("col_b", list(names))
        .agg(F.first("corr"))
        .coalesce(1)
        .sortWithinPartitions(position)
        .select(*names)
    )


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols``, nulls read as 0.

    Two passes over the data, both plain sums that run as generated code:
    the column means, then the sums of products of centred values for each
    unordered pair (the numerically stable two-pass method).  The input is
    kept (spilling to disk if needed) between the passes.  Each pass returns
    one row of ``len(cols)`` or ``len(cols) * (len(cols) + 1) / 2`` numbers,
    so the result - mirrored into ``len(cols)**2`` rows ``(col_a, col_b,
    corr)`` - is bounded by the column count, never by the data.  The
    diagonal is exactly 1 for a non-constant column, any cell with a constant
    column is null, and every value lies in [-1, 1].
    """
    names = list(cols)
    k = len(names)
    filled = df.select(*[_filled(c).alias(f"c{i}") for i, c in enumerate(names)])
    filled = filled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mean_row = filled.agg(*[F.avg(f"c{i}").alias(f"m{i}") for i in range(k)]).collect()[0]
        means = [mean_row[f"m{i}"] for i in range(k)]
        if any(m is None for m in means):
            sums = None
        else:
            centred = [F.col(f"c{i}") - F.lit(float(means[i])) for i in range(k)]
            pairs = [(i, j) for i in range(k) for j in range(i, k)]
            sums = filled.agg(
                *[F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i, j in pairs]
            ).collect()[0]
    finally:
        filled.unpersist()

    def cell(i: int, j: int) -> float | None:
        if sums is None:
            return None
        lo, hi = min(i, j), max(i, j)
        sii, sjj = sums[f"s{i}_{i}"], sums[f"s{j}_{j}"]
        if not sii or not sjj or sii <= 0 or sjj <= 0:
            return None
        if i == j:
            return 1.0
        r = sums[f"s{lo}_{hi}"] / math.sqrt(sii * sjj)
        return max(-1.0, min(1.0, r))

    schema = T.StructType(
        [
            T.StructField("col_a", T.StringType(), False),
            T.StructField("col_b", T.StringType(), False),
            T.StructField("corr", T.DoubleType(), True),
        ]
    )
    rows = [(names[i], names[j], cell(i, j)) for i in range(k) for j in range(k)]
    return df.sparkSession.createDataFrame(rows, schema)

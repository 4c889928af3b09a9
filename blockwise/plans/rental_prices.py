"""Prices of current rentals: exact quartiles, and their change with crime among comparable ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.functions.scalars import parse_currency
from blockwise.operators.profiling import running_counts
from blockwise.plans.latest import listing_rank

COMPARABLE = ("neighbourhood_group_cleansed", "room_type", "accommodates")


def latest_columns(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``id`` and the given columns of every listing at its latest scrape."""
    row = F.max_by(F.struct(*columns), listing_rank())
    return listings.groupBy("id").agg(row.alias("row")).select("id", "row.*")


def price_quartiles(listings: DataFrame) -> DataFrame:
    """Exact quartiles of the nightly price of current rentals per neighbourhood.

    A quartile is the smallest price that at least that share of the rentals costs at most.
    Rentals are counted per price first; the running counts are formed over all
    neighbourhoods at once, so a large one needs no task of its own.
    """
    price = parse_currency("price", thousands=True)
    prices = latest_columns(listings, ["neighbourhood_cleansed", "price"]).select(F.col("neighbourhood_cleansed").alias("column"), price.alias("num"))
    counted = prices.where("num is not null").groupBy("column", "num").agg(F.count("*").alias("cnt"))
    blocks = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    running = running_counts(counted, blocks)
    # one row per neighbourhood
    sizes = running.groupBy("column").agg(F.sum("cnt").alias("rentals"))
    at = {"lower_quartile": 1, "median": 2, "upper_quartile": 3}
    return (
        running.join(sizes, "column").groupBy("column", "rentals")
        .agg(*(F.min(F.when(F.col("cum") * 4 >= F.col("rentals") * q, F.col("num"))).alias(name) for name, q in at.items()))
        .withColumnRenamed("column", "neighbourhood_cleansed")
    )


def effect_within_groups(rows: DataFrame, groups: Sequence[str], cause: str, measures: Sequence[str]) -> DataFrame:
    """How each measure changes with ``cause`` among the rows of a group, with its standard error.

    Every value is taken relative to its group's mean, so that differences between
    groups play no part.  Without any change of ``cause`` within a group both results are null.
    """
    means = rows.groupBy(*groups).agg(*(F.avg(c).alias(f"mean_{c}") for c in (cause, *measures)))
    within = rows.join(means, [*groups]).select(*(
        (F.col(c) - F.col(f"mean_{c}")).alias(c) for c in (cause, *measures)
    ))
    x = F.col(cause)
    sums = within.agg(F.count("*").alias("rentals"), F.sum(x * x).alias("xx"), *(
        f for m in measures for f in (F.sum(x * F.col(m)).alias(f"x_{m}"), F.sum(F.col(m) * F.col(m)).alias(f"yy_{m}"))
    ))
    sums = sums.join(means.agg(F.count("*").alias("groups")))
    by_measure = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(f"x_{m}").alias("xy"), F.col(f"yy_{m}").alias("yy")) for m in measures))
    xx = F.when(F.col("xx") > 0, F.col("xx"))
    freedom = F.col("rentals") - F.col("groups") - 1
    error = F.greatest(F.col("yy") - F.col("xy") * F.col("xy") / xx, F.lit(0.0))
    return sums.select("rentals", "groups", "xx", F.inline(by_measure)).select(
        "measure", "rentals", "groups", (F.col("xy") / xx).alias("effect"),
        F.when(xx.isNotNull() & (freedom > 0), F.sqrt(error / (F.when(freedom > 0, freedom) * xx))).alias("std_error"),
    )

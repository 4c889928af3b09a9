"""The fourteen grouped summaries of the joined table, and their export.

Each summary is a mean per key.  Computed one by one, each would scan the
joined table (and so re-run the whole complaint aggregation and join behind
it).  ``all_summaries`` computes every key's aggregates in one pass with
grouping sets: one scan, one shuffle, a result as small as the number of
distinct keys; each summary is then a projection of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.operators.aggregates import decimal_mean, sort_small


@dataclass(frozen=True)
class Summary:
    """A mean of ``metric`` per ``key``, published under ``alias``."""

    key: str
    metric: str
    alias: str


# The metric ``total_crimes`` is the sum of felony and non-felony counts.
TOTAL_CRIMES = "total_crimes"

SUMMARIES: dict[str, Summary] = {
    "crimes_by_price": Summary("price_range", TOTAL_CRIMES, "mean_total_crimes"),
    "crimes_by_rating": Summary("rating_range", TOTAL_CRIMES, "mean_total_crimes"),
    "rating_by_match": Summary("neighbourhood_match", "rating_range", "mean_rating_range"),
    "price_by_match": Summary("neighbourhood_match", "price_range", "mean_price_range"),
    "price_by_superhost": Summary("superhost", "price_range", "mean_price_range"),
    "rating_by_superhost": Summary("superhost", "rating_range", "mean_rating_range"),
    "rating_by_verified": Summary("host_verified", "rating_range", "mean_rating_range"),
    "price_by_verified": Summary("host_verified", "price_range", "mean_price_range"),
    "host_listings_by_price": Summary("price_range", "host_total_listings_count", "mean_total_listings_count"),
    "host_listings_by_rating": Summary("rating_range", "host_total_listings_count", "mean_total_listings_count"),
    "reviews_by_price": Summary("price_range", "number_of_reviews", "mean_number_of_reviews"),
    "reviews_by_rating": Summary("rating_range", "number_of_reviews", "mean_number_of_reviews"),
    "rating_by_price": Summary("price_range", "rating_range", "mean_rating_range"),
    "price_by_rating": Summary("rating_range", "price_range", "mean_price_range"),
}

SUMMARY_KEYS = ["price_range", "rating_range", "neighbourhood_match", "superhost", "host_verified"]
MEAN_METRICS = ["rating_range", "price_range", "host_total_listings_count", "number_of_reviews"]
# Fractional metrics are averaged through an exact decimal sum.
DECIMAL_METRICS = {"rating_range"}


def _metric_agg(metric: str) -> Column:
    if metric == TOTAL_CRIMES:
        # Sum of the two counts' sums over the group's row count; a null
        # count is skipped in its sum while its row still counts.
        total = F.coalesce(F.sum("felony_crimes"), F.lit(0)) + F.coalesce(
            F.sum("non_felony_crimes"), F.lit(0)
        )
        return total / F.count(F.lit(1))
    if metric in DECIMAL_METRICS:
        return decimal_mean(metric)
    return F.avg(metric)


def summary(joined: DataFrame, name: str) -> DataFrame:
    """One summary: ``key, mean`` per distinct key, sorted by the key."""
    s = SUMMARIES[name]
    out = joined.groupBy(s.key).agg(_metric_agg(s.metric).cast("double").alias(s.alias))
    return sort_small(out, s.key)


def all_summaries(joined: DataFrame) -> DataFrame:
    """Every key's aggregates in one pass with grouping sets.

    Columns: ``gid`` (which key the row belongs to, an index into
    ``SUMMARY_KEYS``), ``key_double`` (the key value as double), the keys
    themselves, and one column per metric.
    """
    keys = SUMMARY_KEYS
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs.append(F.sum("felony_crimes").alias("sum_felony"))
    aggs.append(F.sum("non_felony_crimes").alias("sum_non_felony"))
    aggs += [_metric_agg(m).alias(f"avg_{m}") for m in MEAN_METRICS]
    aggs.append(F.grouping_id(*keys).alias("gid"))
    return joined.groupingSets([[k] for k in keys], *keys).agg(*aggs)


def gid_for(key: str) -> int:
    # grouping_id sets a bit for every key that is not grouped; the first
    # key is the most significant bit.
    n = len(SUMMARY_KEYS)
    idx = SUMMARY_KEYS.index(key)
    all_bits = (1 << n) - 1
    return all_bits & ~(1 << (n - 1 - idx))


def summary_from_sets(sets: DataFrame, name: str) -> DataFrame:
    """Project one summary out of :func:`all_summaries`, sorted by key."""
    s = SUMMARIES[name]
    part = sets.filter(F.col("gid") == F.lit(gid_for(s.key)))
    if s.metric == TOTAL_CRIMES:
        value = (
            F.coalesce(F.col("sum_felony"), F.lit(0)) + F.coalesce(F.col("sum_non_felony"), F.lit(0))
        ) / F.col("rows")
    else:
        value = F.col(f"avg_{s.metric}")
    return sort_small(part.select(F.col(s.key), value.cast("double").alias(s.alias)), s.key)

"""The study's DataFrame-level steps.

Complaints are cleaned and labelled with their precinct's neighbourhood list,
counted per neighbourhood name, and joined by name to cleaned listings.  The
joined table feeds every later analysis.

Counting happens before names are split: the complaint table is reduced to
one row per precinct label (a two-phase aggregation, so a hot precinct is
combined on the map side), and only that small table is exploded into names
and regrouped.  Each name receives its label's full counts, so totals over
names can exceed the number of complaints, and equal names from different
labels merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.functions.scalars import (
    bucket_fraction,
    bucket_fraction_exact,
    bucket_int,
    flag_columns_match,
    flag_equals,
    flag_in_set,
    lower_key,
    parse_currency,
    strict_date,
    strip_word,
    year_month,
)
from blockwise.operators.aggregates import conditional_counts, decimal_mean, regroup_sum
from blockwise.operators.cleaning import not_missing
from blockwise.runtime import DEFAULT_BROADCAST_ROWS, measured_once

# Complaint columns the study keeps; every other column is discarded before
# the null check, so its nulls never drop a row.
COMPLAINT_FIELDS = [
    "boro_nm",
    "cmplnt_fr_dt",
    "law_cat_cd",
    "latitude",
    "longitude",
    "zip_code",
    "precinct_area",
]
CLEAN_COMPLAINT_COLUMNS = COMPLAINT_FIELDS + ["binary_col", "neighborhood_label"]

# Offences before this date are out of the study.
CUTOFF_DATE = "2017-01-01"
FELONY_VALUES = ("FELONY",)
UNKNOWN_LABEL = "Unknown"

CLEAN_LISTING_COLUMNS = [
    "host_total_listings_count",
    "number_of_reviews",
    "price_range",
    "rating_range",
    "neighbourhood_lower",
    "superhost",
    "host_verified",
    "neighbourhood_match",
]
JOINED_COLUMNS = [
    "host_total_listings_count",
    "number_of_reviews",
    "price_range",
    "rating_range",
    "superhost",
    "host_verified",
    "neighbourhood_match",
    "non_felony_crimes",
    "felony_crimes",
]
COUNT_COLUMNS = ["non_felony_crimes", "felony_crimes"]

# Reasons a row leaves cleaning, in the order they are checked.
REASON_NULL_FIELD = "null_field"
REASON_BAD_DATE = "bad_date"
REASON_BEFORE_CUTOFF = "before_cutoff"
REASON_UNKNOWN_PRECINCT = "unknown_precinct"
REASON_BAD_PRICE = "bad_price"
REASON_NO_RATING = "no_rating"


# --------------------------------------------------------------------------
# Complaints


def label_table_bounds(areas: DataFrame) -> dict[str, int]:
    """Row count of the precinct table and an upper bound on neighbourhood names.

    One small job.  Every name split from a label holds at least one of its
    comma- or space-separated words, or is one of the empty pieces between
    separators, so ``sum(words + 1)`` over the labels bounds the number of
    distinct names - and so the rows of any per-name count table.
    """
    return measured_once(areas, "label_table_bounds", _measure_labels)


def _measure_labels(areas: DataFrame) -> dict[str, int]:
    words = F.size(F.split(F.coalesce(F.col("neighborhood_label"), F.lit("")), r"[,\s]+"))
    row = areas.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(words + 1), F.lit(0)).alias("names"),
    ).collect()[0]
    return {"rows": int(row["rows"]), "names": int(row["names"])}


def precinct_lookup(areas: DataFrame, areas_rows: int | None = None) -> DataFrame:
    """Precinct to label, without placeholder labels.

    Broadcast when the precinct table is small: ``areas_rows`` is its known
    row count, otherwise it is measured (once per session and file state).
    """
    lookup = areas.select(
        F.col("precinct").alias("__precinct"), F.col("neighborhood_label")
    ).filter(F.col("neighborhood_label") != F.lit(UNKNOWN_LABEL))
    if areas_rows is None:
        areas_rows = label_table_bounds(areas)["rows"]
    return F.broadcast(lookup) if areas_rows <= DEFAULT_BROADCAST_ROWS else lookup


def clean_complaints(
    complaints: DataFrame,
    areas: DataFrame,
    since: str = CUTOFF_DATE,
    areas_rows: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean complaint rows and label them with their precinct's neighbourhoods.

    A row is kept when the seven study fields are present (no null, no NaN),
    the offence date is a real zero-padded ``MM/dd/yyyy`` date on or after
    ``since``, and the precinct area has a label other than ``Unknown``.
    ``binary_col`` flags an exact ``FELONY``.  Repeated rows stay repeated.
    ``keep`` names further input columns to carry along.
    """
    base = complaints.select(*COMPLAINT_FIELDS, *keep)
    present = base.filter(not_missing(base, COMPLAINT_FIELDS))
    dated = present.filter(strict_date("cmplnt_fr_dt") >= F.lit(since).cast("date"))
    flagged = dated.withColumn("binary_col", flag_in_set("law_cat_cd", FELONY_VALUES))
    lookup = precinct_lookup(areas, areas_rows)
    labelled = flagged.join(lookup, flagged["precinct_area"] == lookup["__precinct"], "inner")
    return labelled.select(*CLEAN_COMPLAINT_COLUMNS, *keep)


def complaint_reject_reason(df: DataFrame, label: Column, since: str = CUTOFF_DATE) -> Column:
    """The first cleaning rule a complaint row fails, or null when it passes."""
    date = strict_date("cmplnt_fr_dt")
    return (
        F.when(~not_missing(df, COMPLAINT_FIELDS), F.lit(REASON_NULL_FIELD))
        .when(date.isNull(), F.lit(REASON_BAD_DATE))
        .when(date < F.lit(since).cast("date"), F.lit(REASON_BEFORE_CUTOFF))
        .when(label.isNull(), F.lit(REASON_UNKNOWN_PRECINCT))
    )


def complaints_rejects(complaints: DataFrame, areas: DataFrame, since: str = CUTOFF_DATE) -> DataFrame:
    """Complaint rows that cleaning drops, with the first rule each fails.

    Columns ``cmplnt_num, rpt_dt, reason``.  Uses the same rules as
    :func:`clean_complaints`, so rejects plus clean rows are all rows.
    """
    base = complaints.select("cmplnt_num", "rpt_dt", *COMPLAINT_FIELDS)
    lookup = precinct_lookup(areas)
    joined = base.join(lookup, base["precinct_area"] == lookup["__precinct"], "left")
    reason = complaint_reject_reason(base, F.col("neighborhood_label"), since)
    return joined.select("cmplnt_num", "rpt_dt", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


# --------------------------------------------------------------------------
# Listings


def listing_buckets(corrected: bool = False) -> dict[str, Column]:
    """Price and rating bucket expressions.

    By default a price with a thousands comma is unreadable and the rating
    is floored in double arithmetic (4.8 gives 4.75).  ``corrected=True``
    accepts commas and buckets ratings exactly in decimal.
    """
    price = bucket_int(parse_currency("price", thousands=corrected), 10)
    rating = (
        bucket_fraction_exact("review_scores_rating", "0.05", 2)
        if corrected
        else bucket_fraction("review_scores_rating", 0.05, 2)
    )
    return {"price_range": price, "rating_range": rating}


def clean_listings(listings: DataFrame, corrected: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Bucket price and rating, derive host flags and the neighbourhood match.

    Rows with a null price or rating bucket are dropped; every other row is
    kept, repeats included.  ``keep`` names further input columns to carry along.
    """
    b = listing_buckets(corrected)
    out = listings.select(
        F.col("host_total_listings_count"),
        F.col("number_of_reviews"),
        b["price_range"].alias("price_range"),
        b["rating_range"].alias("rating_range"),
        lower_key("neighbourhood_cleansed").alias("neighbourhood_lower"),
        flag_equals("host_is_superhost", "t").alias("superhost"),
        flag_equals("host_identity_verified", "t").alias("host_verified"),
        flag_columns_match("host_neighbourhood", "neighbourhood_cleansed").alias("neighbourhood_match"),
        *keep,
    )
    return out.filter(F.col("price_range").isNotNull() & F.col("rating_range").isNotNull())


def listings_rejects(listings: DataFrame) -> DataFrame:
    """Listing rows that cleaning drops: ``id, scrape_id, price, reason``."""
    b = listing_buckets(False)
    reason = F.when(b["price_range"].isNull(), F.lit(REASON_BAD_PRICE)).when(
        b["rating_range"].isNull(), F.lit(REASON_NO_RATING)
    )
    return listings.select("id", "scrape_id", "price", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


# --------------------------------------------------------------------------
# Neighbourhood counts


def precinct_label_counts(clean: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Non-felony and felony counts per precinct label (and any extra keys)."""
    return conditional_counts(clean, ["neighborhood_label", *extra_keys], "binary_col")


def label_names(df: DataFrame, label_col: str = "neighborhood_label", trim: bool = False) -> Column:
    """Explode expression turning a label into its lower-cased names.

    A label splits at each comma with the white space around it, then each
    piece at every run of commas or white space followed by the word ``and``
    and at least one white space.  Whole words ``and`` are deleted (their
    spaces stay) and the name is lower-cased; ``trim=True`` also strips
    leading and trailing white space.
    """
    pieces = F.split(F.col(label_col), r"\s*,\s*")
    names = F.flatten(F.transform(pieces, lambda p: F.split(p, r"[,\s]+and\s+")))
    cleaned = F.transform(names, lambda n: F.lower(strip_word(n, "and")))
    if trim:
        cleaned = F.transform(cleaned, lambda n: F.regexp_replace(n, r"^\s+|\s+$", ""))
    return F.explode(cleaned)


def names_from_labels(per_label: DataFrame, keys: Sequence[str] = (), trim: bool = False) -> DataFrame:
    """Give each name of a label the label's counts and sum them per name."""
    exploded = per_label.select(
        label_names(per_label, trim=trim).alias("neighbourhood_lower"), *keys, *COUNT_COLUMNS
    )
    return regroup_sum(exploded, ["neighbourhood_lower", *keys], COUNT_COLUMNS)


def neighbourhood_crime_counts(clean: DataFrame, trim: bool = False) -> DataFrame:
    """Felony and non-felony counts per neighbourhood name."""
    return names_from_labels(precinct_label_counts(clean), trim=trim)


def neighbourhood_month_counts(clean: DataFrame, trim: bool = False) -> DataFrame:
    """Monthly felony and non-felony counts per neighbourhood name."""
    with_month = clean.withColumn("year_month", year_month(strict_date("cmplnt_fr_dt")))
    per_label = precinct_label_counts(with_month, ["year_month"])
    out = names_from_labels(per_label, ["year_month"], trim=trim)
    return out.select("neighbourhood_lower", "year_month", *COUNT_COLUMNS)


# --------------------------------------------------------------------------
# Joined table


def enrich_listings(
    listings_clean: DataFrame, counts: DataFrame, counts_bound: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Attach the name's counts to each clean listing whose name matches exactly.

    The count table holds one row per name.  With ``counts_bound`` (an upper
    bound on its rows, see :func:`label_table_bounds`) under the broadcast
    limit it is broadcast, so the listings are never shuffled for the join;
    otherwise the join is left to the planner and adaptive execution.
    Unmatched listings are dropped; the name is not returned.  ``keep`` names
    further listing columns to carry along.
    """
    if counts_bound is not None and counts_bound <= DEFAULT_BROADCAST_ROWS:
        counts = F.broadcast(counts)
    joined = listings_clean.join(counts, "neighbourhood_lower", "inner")
    return joined.select(*JOINED_COLUMNS, *keep)


def unmatched_neighbourhoods(listings_clean: DataFrame, counts: DataFrame) -> DataFrame:
    """Listing names with no count, and how many clean rows each loses."""
    per_name = listings_clean.groupBy("neighbourhood_lower").agg(
        F.count(F.lit(1)).alias("listing_rows")
    )
    return per_name.join(counts.select("neighbourhood_lower"), "neighbourhood_lower", "left_anti")


def neighbourhood_summary(listings_clean: DataFrame, counts: DataFrame) -> DataFrame:
    """Per matched name: listing rows, mean buckets and the name's counts.

    Listings are aggregated per name before the join, so only one row per
    name meets the count table.
    """
    per_name = listings_clean.groupBy("neighbourhood_lower").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.avg("price_range").alias("mean_price_range"),
        decimal_mean("rating_range").alias("mean_rating_range"),
    )
    return per_name.join(counts, "neighbourhood_lower", "inner").select(
        "neighbourhood_lower",
        "listing_rows",
        "mean_price_range",
        "mean_rating_range",
        *COUNT_COLUMNS,
    )

"""Current-state tables of the raw feeds: latest complaint reports and
latest listing scrapes, counts that follow them, and how listings change
between scrapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.functions.scalars import bucket_int, parse_currency, strict_date, year_month
from blockwise.operators.spatial import points_in_zones
from blockwise.operators.upsert import read_latest_table, stored_table, upsert_latest
from blockwise.plans.study import clean_complaints


# Rank of an unreadable report date: below the day number of any real date.
UNREADABLE_DATE_RANK = -(2**62)


def complaint_rank() -> Column:
    """Order of a complaint's reports: by report date, unreadable dates lowest.

    The rank is a bigint (days since 1970-01-01), so the per-key maximum is a
    hash aggregation.
    """
    d = strict_date("rpt_dt")
    return F.coalesce(F.unix_date(d).cast("bigint"), F.lit(UNREADABLE_DATE_RANK))


def listing_rank() -> Column:
    """Order of a listing's rows: by scrape id."""
    return F.col("scrape_id")


ZONE_MONTH_SCHEMA = (
    "bucket int, source_version bigint, zone_id int, year_month string, felony_complaints bigint, other_complaints bigint"
)


def refresh_zone_months(
    spark: SparkSession, latest: str, counts: str, areas: DataFrame, zones: DataFrame
) -> DataFrame:
    """Bring the zone-by-month counts at ``counts`` up to the complaint table at ``latest``.

    ``latest`` is the latest-report table kept by ``upsert_latest``.  Counts
    are stored per bucket of that table, with the version of the bucket that
    they were counted from.  Only buckets merged since then are counted again
    and replace their old counts, which withdraws superseded reports.  A run
    that stopped between the merge and the count is caught up by the next one,
    and running again changes nothing.  The counts belong to the given areas
    and zones; start a new table when those change.
    """
    source = stored_table(spark, latest)
    known = read_latest_table(spark, counts, ZONE_MONTH_SCHEMA)
    done = {} if known is None else dict(known.groupBy("bucket").agg(F.max("source_version")).collect())
    stale = {b: found for b, found in source.folders.items() if done.get(b, -1) < found[0]}
    if stale:
        # one row per bucket; it also stands for a bucket in which nothing is left to count
        versions = spark.createDataFrame([(b, v) for b, (v, _) in stale.items()], "bucket int, source_version bigint")
        reports = spark.read.parquet(*[folder for _, folder in stale.values()])
        clean = clean_complaints(reports, areas, keep=["cmplnt_num"])
        reached = points_in_zones(clean, zones).select(
            source.bucket_of("cmplnt_num").alias("bucket"),
            "cmplnt_num",
            "zone_id",
            year_month(strict_date("cmplnt_fr_dt")).alias("year_month"),
            "binary_col",
        )
        # a complaint whose latest date is shared by several reports counts once where they agree
        counted = reached.distinct().groupBy("bucket", "zone_id", "year_month").agg(
            F.count_if(F.col("binary_col") == 1).alias("felony_complaints"),
            F.count_if(F.col("binary_col") == 0).alias("other_complaints"),
        )
        fresh = counted.join(F.broadcast(versions), "bucket").unionByName(versions, allowMissingColumns=True)
        rows = fresh.select("bucket", "source_version", "zone_id", "year_month", "felony_complaints", "other_complaints")
        known = upsert_latest(spark, counts, rows, "bucket", F.col("source_version"))
    if known is None:
        known = spark.createDataFrame([], ZONE_MONTH_SCHEMA)
    return (
        known.filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id", "year_month")
        .agg(F.sum("felony_complaints").alias("felony_complaints"), F.sum("other_complaints").alias("other_complaints"))
    )


def latest_places(listings: DataFrame) -> DataFrame:
    """``id, longitude, latitude`` of every listing at its latest scrape."""
    place = F.max_by(F.struct("longitude", "latitude"), listing_rank())
    return listings.groupBy("id").agg(place.alias("place")).select("id", "place.longitude", "place.latitude")


def first_seen_in_last_scrape(listings: DataFrame) -> DataFrame:
    """``id`` of every listing that only the newest scrape of the table holds."""
    newest = listings.agg(F.max("scrape_id")).collect()[0][0]
    return listings.groupBy("id").agg(F.min("scrape_id").alias("first")).filter(F.col("first") == newest).select("id")


def scrape_changes(listings: DataFrame) -> DataFrame:
    """Listings seen under two or more scrape ids: first and last scrape and price.

    Rows equal in ``(id, scrape_id)`` are copies, so each scrape gives one
    price.  The aggregation is per id with map-side combining, so a listing
    with very many rows does not overload one task.
    """
    per_scrape = listings.select("id", "scrape_id", "price").dropDuplicates(["id", "scrape_id"])
    return (
        per_scrape.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("scrapes"),
            F.min("scrape_id").alias("first_scrape_id"),
            F.max("scrape_id").alias("last_scrape_id"),
            F.min_by(F.struct("price"), F.col("scrape_id"))["price"].alias("first_price"),
            F.max_by(F.struct("price"), F.col("scrape_id"))["price"].alias("last_price"),
        )
        .filter(F.col("scrapes") >= 2)
    )


def price_changes(listings: DataFrame) -> DataFrame:
    """Price bucket at a listing's first and latest scrape, for listings seen twice or more.

    Columns ``id, scrapes, first_scrape_id, last_scrape_id, first_price_range,
    last_price_range, price_range_change``; a bucket is null when its price
    text is unreadable, and so is the change.
    """
    bucket = bucket_int(parse_currency("price"), 10)
    per_scrape = listings.select("id", "scrape_id", bucket.alias("price_range")).dropDuplicates(["id", "scrape_id"])
    out = (
        per_scrape.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("scrapes"),
            F.min("scrape_id").alias("first_scrape_id"),
            F.max("scrape_id").alias("last_scrape_id"),
            F.min_by(F.struct("price_range"), F.col("scrape_id"))["price_range"].alias("first_price_range"),
            F.max_by(F.struct("price_range"), F.col("scrape_id"))["price_range"].alias("last_price_range"),
        )
        .filter(F.col("scrapes") >= 2)
    )
    return out.withColumn(
        "price_range_change", F.try_subtract(F.col("last_price_range"), F.col("first_price_range"))
    )


def revisions(listings: DataFrame) -> DataFrame:
    """What changed in each listing from one of its scrapes to the next.

    One row per changed column: ``id, previous_scrape_id, scrape_id, column_name,
    old_value, new_value``, values as text and null where there is none.  The date
    of the scrape itself is not followed.  Rows equal in ``(id, scrape_id)`` are
    copies, so a listing's history is never longer than the number of scrapes; rows
    without either id are left out.
    """
    followed = [c for c in listings.columns if c not in ("id", "scrape_id", "last_scraped")]
    values = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in followed))
    scrapes = listings.dropna(subset=["id", "scrape_id"]).dropDuplicates(["id", "scrape_id"]).select("id", "scrape_id", values.alias("values"))
    before = F.lag(F.struct("scrape_id", "values")).over(Window.partitionBy("id").orderBy("scrape_id"))

    def pair(old: Column, new: Column) -> Column:
        return F.struct(new["name"].alias("column_name"), old["value"].alias("old_value"), new["value"].alias("new_value"))

    pairs = F.zip_with("before.values", "values", pair)
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    followed_up = scrapes.withColumn("before", before).filter(F.col("before").isNotNull())
    return followed_up.select("id", F.col("before.scrape_id").alias("previous_scrape_id"), "scrape_id", F.inline(changed))

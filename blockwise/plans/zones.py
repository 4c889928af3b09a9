"""Zone-level analyses: complaints and listings located by coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwise.functions.scalars import strict_date, year_month
from blockwise.operators.aggregates import decimal_mean
from blockwise.operators.spatial import point_status, points_in_zones
from blockwise.operators.stats import safe_corr
from blockwise.plans.study import listing_buckets
from blockwise.sources.tables import with_bounds


def zone_bounds(zones: DataFrame) -> DataFrame:
    """Ring and vertex counts and the bounding box of every zone."""
    return with_bounds(zones).select(
        "zone_id", "ntaname", "ring_count", "vertex_count", "xmin", "xmax", "ymin", "ymax"
    )


def complaint_zones(complaints: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """``cmplnt_num, zone_id`` for every complaint row and zone strictly containing it."""
    pts = complaints.select("cmplnt_num", "longitude", "latitude")
    return points_in_zones(pts, zones, cell_size=cell_size).select("cmplnt_num", "zone_id")


def listings_in_zones(listings: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """``id, scrape_id, zone_id`` for every listing row and zone strictly containing it."""
    pts = listings.select("id", "scrape_id", "longitude", "latitude")
    return points_in_zones(pts, zones, cell_size=cell_size).select("id", "scrape_id", "zone_id")


def located_complaints(clean: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Clean complaints with ``zone_id`` and ``ntaname`` of each containing zone."""
    return points_in_zones(clean, zones, cell_size=cell_size, keep=["ntaname"])


def zone_totals(clean: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Each zone with the complaint count of its name (zones sharing a name share it)."""
    located = located_complaints(clean, zones, cell_size)
    per_name = located.groupBy("ntaname").agg(F.count(F.lit(1)).alias("crime_count"))
    return zones.select("zone_id", "ntaname").join(per_name, "ntaname", "inner").select(
        "zone_id", "ntaname", "crime_count"
    )


def zone_trends(clean: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Monthly complaint counts per zone name; months without complaints are absent."""
    located = located_complaints(clean, zones, cell_size)
    with_month = located.withColumn("year_month", year_month(strict_date("cmplnt_fr_dt")))
    return with_month.groupBy("ntaname", "year_month").agg(F.count(F.lit(1)).alias("crime_count"))


def zone_law_category_counts(clean: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Felony, other and total located complaints per zone."""
    located = located_complaints(clean, zones, cell_size)
    return (
        located.groupBy("zone_id")
        .agg(
            F.count_if(F.col("binary_col") == 1).alias("felony_count"),
            F.count_if(F.col("binary_col") == 0).alias("other_count"),
        )
        .withColumn("total_count", F.col("felony_count") + F.col("other_count"))
    )


def complaints_outside_zones(clean: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Clean complaints counted as inside a zone, on a boundary, or outside all zones."""
    status = point_status(clean.select("longitude", "latitude"), zones, cell_size=cell_size)
    return status.groupBy("status").agg(F.count(F.lit(1)).alias("row_count"))


def zone_rental_crime(
    listings: DataFrame, clean: DataFrame, zones: DataFrame, cell_size: float | None = None
) -> DataFrame:
    """Per zone with located listings: listing rows, mean buckets, complaint counts.

    Listing and complaint points are located together in one spatial join
    (one grid index, one broadcast) and reduced in one grouping per zone,
    with conditional aggregates separating the two kinds of point.
    """
    b = listing_buckets(False)
    listing_pts = listings.select(
        "longitude",
        "latitude",
        F.lit(True).alias("is_listing"),
        b["price_range"].alias("price_range"),
        b["rating_range"].alias("rating_range"),
        F.lit(None).cast("int").alias("binary_col"),
    ).filter(F.col("price_range").isNotNull() & F.col("rating_range").isNotNull())
    complaint_pts = clean.select(
        "longitude",
        "latitude",
        F.lit(False).alias("is_listing"),
        F.lit(None).cast("int").alias("price_range"),
        F.lit(None).cast("double").alias("rating_range"),
        F.col("binary_col"),
    )
    located = points_in_zones(listing_pts.unionByName(complaint_pts), zones, cell_size=cell_size)
    is_listing = F.col("is_listing")
    per_zone = located.groupBy("zone_id").agg(
        F.count_if(is_listing).alias("listing_rows"),
        F.avg(F.when(is_listing, F.col("price_range"))).alias("mean_price_range"),
        decimal_mean(F.when(is_listing, F.col("rating_range"))).alias("mean_rating_range"),
        F.count_if(~is_listing).alias("crime_count"),
        F.count_if(~is_listing & (F.col("binary_col") == 1)).alias("felony_count"),
    )
    return per_zone.filter(F.col("listing_rows") > 0).select(
        "zone_id",
        "listing_rows",
        "mean_price_range",
        "mean_rating_range",
        F.col("crime_count").cast("long").alias("crime_count"),
        F.col("felony_count").cast("long").alias("felony_count"),
    )


def _per_thousand(count: str) -> Column:
    """Events per thousand residents; null without residents."""
    return F.when(F.col("population") > 0, F.col(count) * 1000 / F.col("population"))


def zone_crime_rates(
    clean: DataFrame, zones: DataFrame, population: DataFrame, cell_size: float | None = None
) -> DataFrame:
    """Located clean complaints and felonies per zone and offence year, and per thousand residents.

    The population is joined to the counts, one row per zone and year.  Zones
    missing from ``population`` keep their counts; their rates are null, as
    are those of zones without residents.
    """
    located = located_complaints(clean, zones, cell_size)
    per_year = located.groupBy("zone_id", F.year(strict_date("cmplnt_fr_dt")).alias("year")).agg(
        F.count(F.lit(1)).alias("crime_count"),
        F.count_if(F.col("binary_col") == 1).alias("felony_count"),
    )
    counted = per_year.join(population.select("zone_id", "population"), "zone_id", "left")
    return counted.select(
        F.col("zone_id").cast("int").alias("zone_id"),
        "year",
        "crime_count",
        "felony_count",
        "population",
        _per_thousand("crime_count").alias("crimes_per_1000"),
        _per_thousand("felony_count").alias("felonies_per_1000"),
    )


def crime_rate_correlations(rental_crime: DataFrame, population: DataFrame) -> DataFrame:
    """How zones' crime rates go with the mean price and rating of their rentals.

    ``rental_crime`` is the result of :func:`zone_rental_crime`.  Zones
    without residents are left out and every other zone counts once.  One row
    per rate and measure: ``rate, measure, zones, corr``.
    """
    rated = rental_crime.join(population.filter(F.col("population") > 0), "zone_id").select(
        _per_thousand("crime_count").alias("crimes_per_1000"),
        _per_thousand("felony_count").alias("felonies_per_1000"),
        "mean_price_range",
        "mean_rating_range",
    )
    cells = [
        F.struct(
            F.lit(rate).alias("rate"),
            F.lit(measure).alias("measure"),
            F.count(F.lit(1)).alias("zones"),
            safe_corr(F.col(rate), F.col(measure)).alias("corr"),
        )
        for rate in ("crimes_per_1000", "felonies_per_1000")
        for measure in ("mean_price_range", "mean_rating_range")
    ]
    return rated.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def zone_month_felony_share(clean: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Per zone name and month: located complaints, felonies and the felony share."""
    located = located_complaints(clean, zones, cell_size)
    with_month = located.withColumn("year_month", year_month(strict_date("cmplnt_fr_dt")))
    return (
        with_month.groupBy("ntaname", "year_month")
        .agg(
            F.count(F.lit(1)).alias("crime_count"),
            F.count_if(F.col("binary_col") == 1).alias("felony_count"),
        )
        .withColumn("felony_share", F.col("felony_count") / F.col("crime_count"))
    )


def precinct_zone_overlap(clean: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Per precinct area, the zones its located clean complaints fall in.

    Columns ``precinct_area, zone_id, ntaname, complaints, share``; ``share``
    is the zone's part of the area's located complaints.  A check of the
    precinct labels against the zone boundaries: an area whose complaints
    spread over many zones is labelled with more neighbourhoods than one
    name can hold.  The share's window runs over the aggregated
    (area, zone) rows only, so it is bounded by zones per area.
    """
    located = points_in_zones(
        clean.select("longitude", "latitude", "precinct_area"), zones, cell_size=cell_size, keep=["ntaname"]
    )
    per_pair = located.groupBy("precinct_area", "zone_id", "ntaname").agg(
        F.count(F.lit(1)).alias("complaints")
    )
    total = F.sum("complaints").over(Window.partitionBy("precinct_area"))
    return per_pair.withColumn("share", F.col("complaints") / total)


def zone_listing_density(listings: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Listing rows per zone and scrape, to follow rental growth against complaints.

    Columns ``zone_id, scrape_id, listing_rows, distinct_listings``.  Exact
    repeats count in ``listing_rows`` but once in ``distinct_listings``.
    """
    located = points_in_zones(listings.select("id", "scrape_id", "longitude", "latitude"), zones, cell_size=cell_size)
    return located.groupBy("zone_id", "scrape_id").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_distinct("id").alias("distinct_listings"),
    )

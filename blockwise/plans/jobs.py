"""The study's jobs as functions of ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``: ``complaints``,
``listings``, ``precinct_areas`` and ``zones``.  Each job reads what it
needs, runs the DataFrame steps from ``study``, ``summaries`` and ``zones``,
writes the outputs the step publishes under the session's output folder
(see :func:`blockwise.runtime.output_dir`), and returns its result.

Jobs that publish a table return it read back from what they wrote, so the
caller's action does not run the pipeline a second time and the lineage is
cut at the written table.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockwise.functions.scalars import decode_flag, round_half_even
from blockwise.operators.aggregates import (
    approx_distinct_counts,
    distinct_counts,
    ranked_top_k,
    value_counts,
)
from blockwise.operators.batch_fit import fit_from_sums, product_sums, record_sums, stored_sums
from blockwise.operators.nearby import counts_nearby
from blockwise.operators.nearest import nearest_zone
from blockwise.operators.profiling import profile_distinct, profile_table
from blockwise.operators.similar_names import nearest_names
from blockwise.operators.stats import corr_matrix, correlation_lines, holdout_report, ols_report
from blockwise.operators.upsert import upsert_latest
from blockwise.plans import amenities, crime_patterns, rental_prices, study, summaries, zones as zone_plans
from blockwise.plans.latest import (
    complaint_rank,
    first_seen_in_last_scrape,
    latest_places,
    listing_rank,
    price_changes,
    refresh_zone_months,
    revisions,
    scrape_changes,
)
from blockwise.runtime import fresh_dir, output_dir, written_once
from blockwise.sources.sinks import csv_sink, publish_table, quarantine_sink, read_csv_output, replace_files, summary_export
from blockwise.sources.tables import (
    COMPLAINTS,
    boundary_scan,
    csv_scan_headerless,
    read_complaints,
    read_listings,
    read_precinct_areas,
    read_published_complaints,
    read_zone_population,
    read_zones,
    schema_report,
    table_path,
)
from blockwise.streaming.complaints import (
    current_neighbourhood_counts,
    current_zone_month_counts,
    start_clean_stream,
    start_neighbourhood_count_stream,
    start_zone_month_stream,
)

log = logging.getLogger("blockwise")

LISTING_NUMERIC = ["rating_range", "price_range", "host_total_listings_count", "number_of_reviews"]
JOINED_NUMERIC = LISTING_NUMERIC + ["non_felony_crimes", "felony_crimes"]
FLAG_COLUMNS = ["superhost", "host_verified", "neighbourhood_match"]
CORRELATION_COLUMNS = [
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
OLS_FEATURES = {
    "rating_range": [
        "host_total_listings_count",
        "number_of_reviews",
        "price_range",
        "superhost",
        "host_verified",
        "neighbourhood_match",
        "non_felony_crimes",
        "felony_crimes",
    ],
    "price_range": [
        "host_total_listings_count",
        "number_of_reviews",
        "rating_range",
        "superhost",
        "host_verified",
        "neighbourhood_match",
        "non_felony_crimes",
        "felony_crimes",
    ],
}
NEARBY_METRES = 500.0
QUANTILE_PROBS = [0.25, 0.5, 0.75, 0.9, 0.99]
LISTING_CATEGORIES = [
    "host_is_superhost",
    "host_identity_verified",
    "room_type",
    "property_type",
    "neighbourhood_group_cleansed",
]


# --------------------------------------------------------------------------
# helpers


def _tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def out_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_dir(spark, _tag(data_dir), name)


def run_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new folder for one run's output, so results returned earlier stay readable."""
    return fresh_dir(spark, _tag(data_dir), name)


def publish_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a result of bounded size as one headed CSV file and return it read back."""
    csv_sink(df, path, single_file=True)
    return read_csv_output(spark, path, df.schema)


def _complaint_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_complaints(spark, data_dir), read_precinct_areas(spark, data_dir)


def _clean_complaints_df(
    spark: SparkSession, data_dir: str, bounds: dict[str, int] | None = None
) -> DataFrame:
    complaints, areas = _complaint_inputs(spark, data_dir)
    rows = bounds["rows"] if bounds else None
    return study.clean_complaints(complaints, areas, areas_rows=rows)


def _clean_listings_df(spark: SparkSession, data_dir: str, corrected: bool = False) -> DataFrame:
    return study.clean_listings(read_listings(spark, data_dir), corrected)


def _counts_df(
    spark: SparkSession, data_dir: str, trim: bool = False, bounds: dict[str, int] | None = None
) -> DataFrame:
    return study.neighbourhood_crime_counts(_clean_complaints_df(spark, data_dir, bounds), trim)


def joined_table(spark: SparkSession, data_dir: str, corrected: bool = False) -> DataFrame:
    """The joined listing table, as a lazy plan over the raw tables.

    The precinct table is measured once: its row count decides the label
    broadcast and its name bound the count-table broadcast.
    """
    bounds = study.label_table_bounds(read_precinct_areas(spark, data_dir))
    return study.enrich_listings(
        _clean_listings_df(spark, data_dir, corrected),
        _counts_df(spark, data_dir, trim=corrected, bounds=bounds),
        counts_bound=bounds["names"],
    )


# --------------------------------------------------------------------------
# schema reports


def complaints_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of every column of the raw complaint extract."""
    raw = read_complaints(spark, data_dir)
    raw.printSchema()
    return schema_report(raw)


def listings_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of every column of the raw listings file."""
    raw = read_listings(spark, data_dir)
    raw.printSchema()
    raw.show(1, truncate=False, vertical=True)
    return schema_report(raw)


# --------------------------------------------------------------------------
# cleaning and the joined table


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled complaints; published as a headed CSV table."""
    clean = publish_table(_clean_complaints_df(spark, data_dir), run_path(spark, data_dir, "clean_complaints"))
    clean.show(20, truncate=False)
    return clean


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed, flagged listings; published as a headed CSV table."""
    raw = read_listings(spark, data_dir)
    log.info("listing rows in: %d", raw.count())
    out = publish_table(study.clean_listings(raw), run_path(spark, data_dir, "clean_listings"))
    out.show(20, truncate=False)
    log.info("listing rows out: %d", out.count())
    return out


def clean_listings_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings with commas accepted in prices and exact rating buckets."""
    return _clean_listings_df(spark, data_dir, corrected=True)


def complaints_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint rows cleaning drops, with the first rule each fails; quarantined."""
    complaints, areas = _complaint_inputs(spark, data_dir)
    rejects = study.complaints_rejects(complaints, areas)
    path = quarantine_sink(rejects, run_path(spark, data_dir, "quarantine/complaints"))
    return spark.read.schema(rejects.schema).parquet(path)


def listings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows cleaning drops, with the reason; quarantined."""
    rejects = study.listings_rejects(read_listings(spark, data_dir))
    path = quarantine_sink(rejects, run_path(spark, data_dir, "quarantine/listings"))
    return spark.read.schema(rejects.schema).parquet(path)


def precinct_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Felony and non-felony clean complaints per precinct label, before splitting."""
    return study.precinct_label_counts(_clean_complaints_df(spark, data_dir))


def neighbourhood_crime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Felony and non-felony complaints per neighbourhood name."""
    return _counts_df(spark, data_dir)


def neighbourhood_crime_counts_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood counts with names trimmed of surrounding white space."""
    return _counts_df(spark, data_dir, trim=True)


def neighbourhood_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly felony and non-felony counts per neighbourhood name."""
    return study.neighbourhood_month_counts(_clean_complaints_df(spark, data_dir))


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined table; published as a headed CSV table."""
    joined = publish_table(joined_table(spark, data_dir), run_path(spark, data_dir, "joined"))
    joined.show(10, truncate=False)
    return joined


def enrich_listings_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined table from corrected listing buckets and trimmed names."""
    return joined_table(spark, data_dir, corrected=True)


def unmatched_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing names that find no count, with the rows they lose."""
    return study.unmatched_neighbourhoods(_clean_listings_df(spark, data_dir), _counts_df(spark, data_dir))


def neighbourhood_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing name that finds no count, the most similarly spelt name that has one."""
    counts = written_once(_counts_df(spark, data_dir), "neighbourhood-counts")
    lost = written_once(study.unmatched_neighbourhoods(_clean_listings_df(spark, data_dir), counts), "unmatched-names")
    found = nearest_names(lost.select(F.col("neighbourhood_lower").alias("name")), counts.select(F.col("neighbourhood_lower").alias("name")))
    joined = lost.join(found, lost["neighbourhood_lower"] == found["name"], "left")
    return joined.select("neighbourhood_lower", "listing_rows", "suggested_name", "edits")


def neighbourhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched name: listing rows, mean buckets and crime counts."""
    return study.neighbourhood_summary(_clean_listings_df(spark, data_dir), _counts_df(spark, data_dir))


def crime_by_price_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole slice from raw files to mean crimes per price bucket.

    Publishes clean complaints, clean listings, the joined table and the
    summary; each later stage reads the table the earlier one wrote.
    """
    complaints, areas = _complaint_inputs(spark, data_dir)
    bounds = study.label_table_bounds(areas)
    clean_c = publish_table(
        study.clean_complaints(complaints, areas, areas_rows=bounds["rows"]),
        run_path(spark, data_dir, "slice/clean_complaints"),
    )
    clean_l = publish_table(
        study.clean_listings(read_listings(spark, data_dir)), run_path(spark, data_dir, "slice/clean_listings")
    )
    counts = study.neighbourhood_crime_counts(clean_c)
    joined = publish_table(
        study.enrich_listings(clean_l, counts, counts_bound=bounds["names"]),
        run_path(spark, data_dir, "slice/joined"),
    )
    result = summaries.summary(joined, "crimes_by_price")
    return publish_csv(spark, result, run_path(spark, data_dir, "slice/crimes_by_price"))


# --------------------------------------------------------------------------
# summaries and report data


def _summary_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return summaries.summary(joined_table(spark, data_dir), name)

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"Summary {name}: {summaries.SUMMARIES[name].alias} per {summaries.SUMMARIES[name].key}."
    return job


crimes_by_price = _summary_job("crimes_by_price")
crimes_by_rating = _summary_job("crimes_by_rating")
rating_by_match = _summary_job("rating_by_match")
price_by_match = _summary_job("price_by_match")
price_by_superhost = _summary_job("price_by_superhost")
rating_by_superhost = _summary_job("rating_by_superhost")
rating_by_verified = _summary_job("rating_by_verified")
price_by_verified = _summary_job("price_by_verified")
host_listings_by_price = _summary_job("host_listings_by_price")
host_listings_by_rating = _summary_job("host_listings_by_rating")
reviews_by_price = _summary_job("reviews_by_price")
reviews_by_rating = _summary_job("reviews_by_rating")
rating_by_price = _summary_job("rating_by_price")
price_by_rating = _summary_job("price_by_rating")


def export_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all fourteen summaries, one sorted headed CSV folder each, over those of earlier runs.

    All summaries come from one grouping-sets pass over the joined table;
    that small result is cached while the fourteen files are written side by
    side.
    """
    sets = summaries.all_summaries(joined_table(spark, data_dir)).persist()
    try:
        tables = {name: summaries.summary_from_sets(sets, name) for name in summaries.SUMMARIES}
        keys = {n: [s.key] for n, s in summaries.SUMMARIES.items()}
        drafts = summary_export(tables, run_path(spark, data_dir, "summary-drafts"), keys)
        replace_files(spark, drafts, out_path(spark, data_dir, "summaries"))
        rows_per_gid = {
            r["gid"]: r["n"] for r in sets.groupBy("gid").agg(F.count(F.lit(1)).alias("n")).collect()
        }
    finally:
        sets.unpersist()
    counts = [
        (name, int(rows_per_gid.get(summaries.gid_for(s.key), 0)))
        for name, s in summaries.SUMMARIES.items()
    ]
    schema = T.StructType(
        [T.StructField("summary", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
    )
    return spark.createDataFrame(counts, schema)


def report_price_vs_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: mean crimes per price bucket below 500."""
    return crimes_by_price(spark, data_dir).filter(F.col("price_range") < 500)


def report_rating_vs_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: mean crimes per rating bucket above 3."""
    return crimes_by_rating(spark, data_dir).filter(F.col("rating_range") > 3)


def report_rating_vs_superhost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table data: mean rating bucket per superhost flag, two decimals, flag as text."""
    s = rating_by_superhost(spark, data_dir)
    return s.select(
        decode_flag("superhost").alias("superhost"),
        round_half_even("mean_rating_range", 2).alias("mean_rating_range"),
    )


def report_rating_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: mean reviews for every rating bucket."""
    return reviews_by_rating(spark, data_dir)


def report_rating_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: mean price bucket per rating bucket above 3."""
    return price_by_rating(spark, data_dir).filter(F.col("rating_range") > 3)


# --------------------------------------------------------------------------
# profiles


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, numeric statistics, flag frequencies and top names of clean listings."""
    clean = _clean_listings_df(spark, data_dir)
    return profile_table(clean, LISTING_NUMERIC, FLAG_COLUMNS, top_col="neighbourhood_lower", top_k=5)


def profile_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, numeric statistics and flag frequencies of the joined table."""
    return profile_table(joined_table(spark, data_dir), JOINED_NUMERIC, FLAG_COLUMNS)


def profile_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and every column's distinct count and values, of clean complaints."""
    return profile_distinct(_clean_complaints_df(spark, data_dir))


def complaint_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct count of every raw complaint column, null counted."""
    return distinct_counts(read_complaints(spark, data_dir))


def approx_complaint_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct count of every raw complaint column, null counted."""
    return approx_distinct_counts(read_complaints(spark, data_dir))


def approx_listing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of the clean numeric columns."""
    clean = _clean_listings_df(spark, data_dir)
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    cells = []
    for c in LISTING_NUMERIC:
        q = F.percentile_approx(F.col(c).cast("double"), probs, 10_000)
        for i, p in enumerate(QUANTILE_PROBS):
            cells.append(
                F.struct(F.lit(c).alias("column"), F.lit(p).alias("p"), q.getItem(i).alias("value"))
            )
    return clean.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def listing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of the raw listings' categorical columns, null included."""
    vc = value_counts(read_listings(spark, data_dir), LISTING_CATEGORIES)
    return vc.select("column", F.col("item").alias("value"), "row_count")


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five names with the most clean listing rows, ranked 1 to 5."""
    return ranked_top_k(_clean_listings_df(spark, data_dir), "neighbourhood_lower", 5, "listing_count")


# --------------------------------------------------------------------------
# models


def _ols(spark: SparkSession, data_dir: str, label: str, corrected: bool = False) -> DataFrame:
    joined = joined_table(spark, data_dir, corrected)
    return ols_report(joined, label, OLS_FEATURES[label])


def ols_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of rating bucket on the other eight joined columns."""
    return _ols(spark, data_dir, "rating_range")


def ols_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of price bucket on the other eight joined columns."""
    return _ols(spark, data_dir, "price_range")


def ols_rating_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of rating bucket on the corrected joined table."""
    return _ols(spark, data_dir, "rating_range", corrected=True)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the nine joined columns."""
    return corr_matrix(joined_table(spark, data_dir), CORRELATION_COLUMNS)


def report_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation cells rounded to two decimals; also written as a 9 x 9 grid.

    The grid file has no header: row i, column j holds corr(col_i, col_j) in
    the fixed column order.  The 81 cells are computed once and cached while
    the grid is written.
    """
    cells = correlation_matrix(spark, data_dir).select(
        "col_a", "col_b", round_half_even("corr", 2).alias("corr")
    )
    cells = cells.persist()
    grid = correlation_lines(cells, CORRELATION_COLUMNS)
    try:
        csv_sink(grid, run_path(spark, data_dir, "report_correlations"), single_file=True, header=False)
        # the result is the 81 cells, bounded by the column count
        rows = cells.collect()
    finally:
        cells.unpersist()
    return spark.createDataFrame(rows, cells.schema)


def read_correlation_grid(spark: SparkSession, path: str) -> DataFrame:
    """The headerless correlation file with its lines and columns named by position.

    The file holds one line per column of the joined table, so one task reads
    it and numbers its lines.  Cells are rounded to two decimals.
    """
    lines = csv_scan_headerless(spark, path, CORRELATION_COLUMNS, "double").coalesce(1)
    names = F.array(*[F.lit(c) for c in CORRELATION_COLUMNS])
    return lines.select(
        F.get(names, F.monotonically_increasing_id().cast("int")).alias("row_name"),
        *[round_half_even(c, 2).alias(c) for c in CORRELATION_COLUMNS],
    )


def load_published_complaints(spark: SparkSession, extract: str) -> DataFrame:
    """Load the complaint extract as published into a typed table."""
    return written_once(read_published_complaints(spark, extract), "published-complaints")


def load_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Load zone boundaries from GeoJSON into the table that locates complaints and rentals."""
    return written_once(boundary_scan(spark, path), "boundaries")


def crime_predictive_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether crime counts help to predict price and rating of listings not seen before.

    Models with and without the crime counts are fitted on listings known
    before the newest scrape and scored on those that only that scrape holds.
    """
    raw = read_listings(spark, data_dir)
    new = first_seen_in_last_scrape(raw).withColumn("is_new", F.lit(True))
    flagged = raw.join(new, "id", "left").withColumn("is_new", F.coalesce("is_new", F.lit(False)))
    bounds = study.label_table_bounds(read_precinct_areas(spark, data_dir))
    joined = study.enrich_listings(
        study.clean_listings(flagged, keep=["is_new"]),
        _counts_df(spark, data_dir, bounds=bounds),
        counts_bound=bounds["names"],
        keep=["is_new"],
    )
    models = []
    for target, features in OLS_FEATURES.items():
        models.append((target, "with_crime", features))
        models.append((target, "without_crime", [f for f in features if f not in study.COUNT_COLUMNS]))
    return holdout_report(joined, "is_new", models)


def amenity_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and rating bucket of clean listings with and without each amenity."""
    return amenities.amenity_effects(read_listings(spark, data_dir))


def current_rating_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating regression over all scrapes, for which only scrapes not seen before are read.

    A scrape keeps the crime counts that it was joined with; withdraw it to have it counted anew.
    """
    path, features = out_path(spark, data_dir, "rating-fit"), OLS_FEATURES["rating_range"]
    known = stored_sums(spark, path).select(F.col("batch").cast("long").alias("scrape_id"))
    raw = read_listings(spark, data_dir)
    # one row per scrape
    new = raw.select("scrape_id").distinct().join(known, "scrape_id", "left_anti").collect()
    if new:
        fresh = study.clean_listings(raw.where(F.col("scrape_id").isin([r[0] for r in new])), keep=["scrape_id"])
        bounds = study.label_table_bounds(read_precinct_areas(spark, data_dir))
        joined = study.enrich_listings(fresh, _counts_df(spark, data_dir, bounds=bounds), bounds["names"], keep=["scrape_id"])
        record_sums(spark, path, product_sums(joined, "scrape_id", [*features, "rating_range"]))
    return fit_from_sums(stored_sums(spark, path), "rating_range", features)


# --------------------------------------------------------------------------
# upserts


def complaints_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complaint number, its latest report; merged into a versioned table."""
    raw = read_complaints(spark, data_dir)
    path = out_path(spark, data_dir, "complaints_latest")
    return upsert_latest(spark, path, raw, "cmplnt_num", complaint_rank())


def located_complaint_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per zone and month, each under its latest report; refreshed from what changed."""
    complaints_latest(spark, data_dir)
    return refresh_zone_months(
        spark,
        out_path(spark, data_dir, "complaints_latest"),
        out_path(spark, data_dir, "located_complaint_months"),
        read_precinct_areas(spark, data_dir),
        read_zones(spark, data_dir),
    )


def listings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing id, its row from the latest scrape; merged into a versioned table."""
    raw = read_listings(spark, data_dir)
    path = out_path(spark, data_dir, "listings_latest")
    return upsert_latest(spark, path, raw, "id", listing_rank())


def listing_scrape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest scrape, and the price at each, of listings seen more than once."""
    return scrape_changes(read_listings(spark, data_dir))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price bucket at the first and latest scrape of listings seen more than once."""
    return price_changes(read_listings(spark, data_dir))


def listing_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of a listing that changed from one scrape to the next, for audits of the rental feed."""
    return revisions(read_listings(spark, data_dir))


# --------------------------------------------------------------------------
# zones


def zone_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring and vertex counts and bounding box per zone."""
    return zone_plans.zone_bounds(read_zones(spark, data_dir))


def complaint_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw complaint row paired with each zone strictly containing it."""
    return zone_plans.complaint_zones(read_complaints(spark, data_dir), read_zones(spark, data_dir))


def listings_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row paired with each zone strictly containing it."""
    return zone_plans.listings_in_zones(read_listings(spark, data_dir), read_zones(spark, data_dir))


def report_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map data: each zone with its name's located complaint count; written."""
    out = zone_plans.zone_totals(_clean_complaints_df(spark, data_dir), read_zones(spark, data_dir))
    return publish_csv(spark, out.orderBy("zone_id"), run_path(spark, data_dir, "report_zone_totals"))


def report_zone_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly located complaint counts per zone name; written."""
    out = zone_plans.zone_trends(_clean_complaints_df(spark, data_dir), read_zones(spark, data_dir))
    return publish_csv(
        spark, out.orderBy("ntaname", "year_month"), run_path(spark, data_dir, "report_zone_trends")
    )


def zone_law_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Felony, other and total located clean complaints per zone."""
    return zone_plans.zone_law_category_counts(_clean_complaints_df(spark, data_dir), read_zones(spark, data_dir))


def complaints_outside_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean complaints inside a zone, on a boundary, or outside all zones."""
    return zone_plans.complaints_outside_zones(_clean_complaints_df(spark, data_dir), read_zones(spark, data_dir))


def zone_month_felony_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone name and month: located complaints, felonies and their share."""
    return zone_plans.zone_month_felony_share(_clean_complaints_df(spark, data_dir), read_zones(spark, data_dir))


def precinct_zone_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per precinct area, the zones its located clean complaints fall in, with shares."""
    return zone_plans.precinct_zone_overlap(_clean_complaints_df(spark, data_dir), read_zones(spark, data_dir))


def zone_listing_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows and distinct listings per zone and scrape."""
    return zone_plans.zone_listing_density(read_listings(spark, data_dir), read_zones(spark, data_dir))


def zone_rental_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: located listing rows, mean buckets and located complaint counts."""
    return zone_plans.zone_rental_crime(
        read_listings(spark, data_dir), _clean_complaints_df(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_crime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located clean complaints per zone and year, and per thousand residents."""
    return zone_plans.zone_crime_rates(
        _clean_complaints_df(spark, data_dir), read_zones(spark, data_dir), read_zone_population(spark, data_dir)
    )


def crime_rate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of zones' crime rates with the mean price and rating of their rentals."""
    return zone_plans.crime_rate_correlations(
        zone_rental_crime(spark, data_dir), read_zone_population(spark, data_dir)
    )


def listing_nearby_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean complaints and felonies within 500 metres of every listing's latest place."""
    near = counts_nearby(
        latest_places(read_listings(spark, data_dir)),
        _clean_complaints_df(spark, data_dir),
        NEARBY_METRES,
        {"crimes_nearby": F.lit(1), "felonies_nearby": F.col("binary_col")},
    )
    return near.select("id", "crimes_nearby", "felonies_nearby")


def complaints_nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean complaint with the zone nearest to it and the distance in metres."""
    complaints, areas = _complaint_inputs(spark, data_dir)
    clean = study.clean_complaints(complaints, areas, keep=["cmplnt_num"]).select("cmplnt_num", "longitude", "latitude")
    return nearest_zone(clean, read_zones(spark, data_dir)).select("cmplnt_num", "zone_id", "distance_m")


def crime_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones that together with their neighbours have more or fewer complaints than chance would give."""
    counts = zone_law_category_counts(spark, data_dir).select("zone_id", F.col("total_count").alias("crime_count"))
    return crime_patterns.crime_hot_spots(read_zones(spark, data_dir), counts)


def zone_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of steady level in the monthly complaints of every zone name."""
    trends = zone_plans.zone_trends(_clean_complaints_df(spark, data_dir), read_zones(spark, data_dir))
    return crime_patterns.trend_breaks(written_once(trends, "zone-trends"))


def complaint_month_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per offence month, as reported and as expected once late reports are in."""
    complaints, areas = _complaint_inputs(spark, data_dir)
    return crime_patterns.month_nowcast(study.clean_complaints(complaints, areas, keep=["rpt_dt"]))


# --------------------------------------------------------------------------
# current rentals


def neighbourhood_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the nightly price of current rentals per neighbourhood."""
    return rental_prices.price_quartiles(read_listings(spark, data_dir))


def comparable_rentals_crime_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How price and rating change with nearby crime among rentals of the same borough, room type and size."""
    raw = read_listings(spark, data_dir)
    latest = rental_prices.latest_columns(raw, [c for c in raw.columns if c != "id"])
    rentals = study.clean_listings(latest, keep=["id", *rental_prices.COMPARABLE])
    near = listing_nearby_crimes(spark, data_dir).select("id", "crimes_nearby")
    rows = written_once(rentals.join(near, "id").select(*rental_prices.COMPARABLE, "crimes_nearby", "price_range", "rating_range"), "comparable-rentals")
    return rental_prices.effect_within_groups(rows, rental_prices.COMPARABLE, "crimes_nearby", ["price_range", "rating_range"])


# --------------------------------------------------------------------------
# streams


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean complaints as a stream into an append-only table; restartable."""
    base = out_path(spark, data_dir, "stream/clean_complaints")
    source = table_path(data_dir, COMPLAINTS)
    areas = read_precinct_areas(spark, data_dir)
    _await(start_clean_stream(spark, source, areas, f"{base}/table", f"{base}/checkpoint"))
    schema = study.clean_complaints(read_complaints(spark, data_dir), areas).schema
    return spark.read.schema(schema).parquet(f"{base}/table")


def stream_neighbourhood_crime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood counts kept current by a stateful stream; restartable."""
    base = out_path(spark, data_dir, "stream/neighbourhood_counts")
    source = table_path(data_dir, COMPLAINTS)
    areas = read_precinct_areas(spark, data_dir)
    _await(start_neighbourhood_count_stream(spark, source, areas, f"{base}/changes", f"{base}/checkpoint"))
    return current_neighbourhood_counts(spark, f"{base}/changes")


def stream_zone_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-by-month located counts kept current by a stateful stream; restartable."""
    base = out_path(spark, data_dir, "stream/zone_month_counts")
    source = table_path(data_dir, COMPLAINTS)
    areas = read_precinct_areas(spark, data_dir)
    zones = read_zones(spark, data_dir)
    _await(start_zone_month_stream(spark, source, areas, zones, f"{base}/changes", f"{base}/checkpoint"))
    return current_zone_month_counts(spark, f"{base}/changes")


# --------------------------------------------------------------------------
# the whole study


def study_refresh(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Run the whole study from the raw tables and write every output.

    Each stage reads the table the stage before it wrote, so nothing is
    computed twice: clean complaints and listings, neighbourhood counts and
    the joined table first; then, side by side from a few threads, the three
    profiles, both regressions, the correlation matrix, the fourteen
    summaries and the two zone reports, which depend only on those tables.
    Returns one row per written output: ``output, path, row_count``.
    """
    root = run_path(spark, data_dir, "study")

    def publish(name: str, df: DataFrame, single_file: bool = False) -> list[tuple[str, str, DataFrame]]:
        path = f"{root}/{name}"
        return [(name, path, publish_csv(spark, df, path) if single_file else publish_table(df, path))]

    complaints, areas = _complaint_inputs(spark, data_dir)
    zones = read_zones(spark, data_dir)
    bounds = study.label_table_bounds(areas)
    written = publish("clean_complaints", study.clean_complaints(complaints, areas, areas_rows=bounds["rows"]))
    clean_c = written[-1][2]
    written += publish("clean_listings", study.clean_listings(read_listings(spark, data_dir)))
    clean_l = written[-1][2]
    written += publish("neighbourhood_crime_counts", study.neighbourhood_crime_counts(clean_c), True)
    counts = written[-1][2]
    written += publish("joined", study.enrich_listings(clean_l, counts, counts_bound=bounds["names"]))
    joined = written[-1][2]

    def summaries_step() -> list[tuple[str, str, DataFrame]]:
        sets = summaries.all_summaries(joined).persist()
        try:
            tables = {name: summaries.summary_from_sets(sets, name) for name in summaries.SUMMARIES}
            keys = {n: [s.key] for n, s in summaries.SUMMARIES.items()}
            paths = summary_export(tables, f"{root}/summaries", keys, parallelism=2)
        finally:
            sets.unpersist()
        return [(n, p, read_csv_output(spark, p, tables[n].schema)) for n, p in paths.items()]

    steps = [
        lambda: publish(
            "profile_listings", profile_table(clean_l, LISTING_NUMERIC, FLAG_COLUMNS, "neighbourhood_lower"), True
        ),
        lambda: publish("profile_joined", profile_table(joined, JOINED_NUMERIC, FLAG_COLUMNS), True),
        lambda: publish("profile_complaints", profile_distinct(clean_c)),
        lambda: publish("ols_rating_range", ols_report(joined, "rating_range", OLS_FEATURES["rating_range"]), True),
        lambda: publish("ols_price_range", ols_report(joined, "price_range", OLS_FEATURES["price_range"]), True),
        lambda: publish("correlation_matrix", corr_matrix(joined, CORRELATION_COLUMNS), True),
        summaries_step,
        lambda: publish("report_zone_totals", zone_plans.zone_totals(clean_c, zones), True),
        lambda: publish("report_zone_trends", zone_plans.zone_trends(clean_c, zones), True),
    ]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for part in pool.map(lambda step: step(), steps):
            written += part

    rows = [(name, path, out.count()) for name, path, out in written]
    schema = T.StructType(
        [
            T.StructField("output", T.StringType(), False),
            T.StructField("path", T.StringType(), False),
            T.StructField("row_count", T.LongType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)

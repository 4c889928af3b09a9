"""Structured Streaming ingest of complaint reports.

Reports arrive as Parquet files in a folder.  Three continuous jobs keep the
study current:

* :func:`start_clean_stream` appends cleaned rows to a Parquet table.  The
  file sink's commit log makes the output exactly-once across restarts.
* :func:`start_neighbourhood_count_stream` keeps per-label felony and
  non-felony counts in Spark's state store and
* :func:`start_zone_month_stream` keeps located counts per zone name and
  month the same way.  Neither uses a watermark: a report about an offence
  months or years old still updates its old month.  Keys are bounded (labels;
  zone names times months), so the state stays small.

Aggregating streams run in update mode.  Every micro-batch writes the keys it
changed, with their full current counts, into its own partition
``batch_id=<n>`` of a change table; a replayed batch adds the same rows to its
partition again, so restarts neither lose nor double count.  The current table
is the newest row per key.  Every ``MERGE_EVERY`` batches it is written out
whole, and readers need only that and the batches after it.

Every start call takes a ``checkpoint`` folder: stopping a query and starting
it again with the same folder resumes where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockwise.functions.scalars import strict_date, year_month
from blockwise.operators.spatial import points_in_zones
from blockwise.plans import study
from blockwise.runtime import hadoop_path, is_directory, path_exists

# A thousand years: file streams skip files that are this much older than the newest one.
_ANY_AGE = "365000d"

# Batches of a change table after which its current rows are written out together.
MERGE_EVERY = 50


def stream_source_path(spark: SparkSession, source: str) -> str:
    """A path a file stream can watch.

    A folder is watched as it is.  A single file is watched through a glob
    that matches only its own name, since a file stream needs a folder or a
    pattern.
    """
    if is_directory(spark, source):
        return source
    head, _, name = source.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def complaint_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read complaint files under ``source`` as a stream, oldest files first.

    The schema is taken from the files present now (file streams need a
    fixed schema).  A file is read however old its timestamp is.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", _ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, source))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_clean_stream(
    spark: SparkSession,
    source: str,
    areas: DataFrame,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean complaints as they arrive and append them to the table at ``sink``."""
    clean = study.clean_complaints(complaint_stream(spark, source, max_files_per_trigger), areas)
    writer = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def _changelog_writer(table: str, keys: Sequence[str], merge_every: int):
    root = table.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch repeats rows that are equal to those it wrote before.
        batch.write.mode("append").parquet(f"{root}/changes/batch_id={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            newest = _newest_rows(batch.sparkSession, root, keys)
            newest.write.parquet(f"{root}/merged/upto={batch_id}-{uuid.uuid4().hex[:8]}")

    return write_batch


def _last_merge(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Last batch and folder of the newest finished merge; -1 and None before the first."""
    fs, folder = hadoop_path(spark, f"{root}/merged")
    found = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    done = [(int(p.getName()[5:].split("-")[0]), str(p)) for p in found if path_exists(spark, f"{p}/_SUCCESS")]
    return max(done, default=(-1, None))


def _newest_rows(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key, with the batch that wrote it."""
    upto, merged = _last_merge(spark, root)
    changes = spark.read.parquet(f"{root}/changes").withColumn("batch_id", F.col("batch_id").cast("long"))
    rows = changes.filter(F.col("batch_id") > upto)
    if merged:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(merged))
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*keys, "__v.*")


def _start_changelog(
    counts: DataFrame, table: str, keys: Sequence[str], checkpoint: str, available_now: bool, merge_every: int
) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_writer(table, keys, merge_every))
    )
    return _trigger(writer, available_now).start()


def read_current(
    spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str], schema: str | None = None
) -> DataFrame:
    """The newest row per key of a change table written by an aggregating stream.

    Before the first batch has written anything the table is empty; with a
    ``schema`` (DDL of keys and values) an empty frame is returned then.
    """
    root = table.rstrip("/")
    if schema is not None and not path_exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], schema)
    return _newest_rows(spark, root, keys).select(*keys, *values)


def start_neighbourhood_count_stream(
    spark: SparkSession,
    source: str,
    areas: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keep felony and non-felony counts per precinct label current."""
    clean = study.clean_complaints(complaint_stream(spark, source, max_files_per_trigger), areas)
    per_label = study.precinct_label_counts(clean)
    return _start_changelog(per_label, table, ["neighborhood_label"], checkpoint, available_now, merge_every)


def current_neighbourhood_counts(spark: SparkSession, table: str, trim: bool = False) -> DataFrame:
    """Neighbourhood counts from the label change table: split labels, regroup."""
    per_label = read_current(
        spark,
        table,
        ["neighborhood_label"],
        study.COUNT_COLUMNS,
        "neighborhood_label string, non_felony_crimes bigint, felony_crimes bigint",
    )
    return study.names_from_labels(per_label, trim=trim)


def start_zone_month_stream(
    spark: SparkSession,
    source: str,
    areas: DataFrame,
    zones: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
    cell_size: float | None = None,
) -> StreamingQuery:
    """Keep located complaint counts per zone name and month current."""
    clean = study.clean_complaints(complaint_stream(spark, source, max_files_per_trigger), areas)
    located = points_in_zones(clean, zones, cell_size=cell_size, keep=["ntaname"])
    monthly = (
        located.withColumn("year_month", year_month(strict_date("cmplnt_fr_dt")))
        .groupBy("ntaname", "year_month")
        .agg(F.count(F.lit(1)).alias("crime_count"))
    )
    return _start_changelog(monthly, table, ["ntaname", "year_month"], checkpoint, available_now, merge_every)


def current_zone_month_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_current(
        spark, table, ["ntaname", "year_month"], ["crime_count"], "ntaname string, year_month string, crime_count bigint"
    )

"""Writers: headed CSV folders, per-summary exports and quarantine tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from blockwise.runtime import hadoop_path, written_once

# Writer options that keep values exactly: no trimming of leading or trailing
# spaces, doubled quotes as the escape, and a quoted "" for empty strings so
# they read back as empty rather than null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading back: an unquoted empty field is null and a quoted "" is the empty
# string; the null marker is a character text never holds.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_sink(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    header: bool = True,
    compression: str | None = None,
) -> str:
    """Write ``df`` as CSV into the new folder ``path``; an existing one is an error.

    ``single_file=True`` gives one CSV file.  It funnels the rows through one
    writer task, so use it for bounded results (summaries, reports); an
    already sorted frame keeps its order.  Large tables are written in
    parallel, one headed part file per task.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.options(**CSV_WRITE_OPTIONS).option("header", str(header).lower())
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def read_csv_output(spark, path: str, schema) -> DataFrame:
    """Read back a folder written by :func:`csv_sink` with the given schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write a large table as headed CSV and return its rows for later stages.

    The rows are computed once into Parquet and the CSV is written from there.
    Later stages read the Parquet copy, whose files can be split and whose
    unused columns are skipped, which quoted multi-line CSV does not allow.
    """
    stored = written_once(df, "tables")
    csv_sink(stored, path)
    return stored


def summary_export(
    tables: Mapping[str, DataFrame],
    folder: str,
    sort_keys: Mapping[str, Sequence[str]] | None = None,
    parallelism: int = 8,
) -> dict[str, str]:
    """Write each named table to ``folder/<name>`` as one headed, uncompressed CSV.

    Tables are small (bounded by their keys) and sorted by their key columns
    (``sort_keys[name]``, else the first column) inside their one output
    file.  The writes are independent jobs, submitted from a few threads so
    the scheduler runs them side by side.  Returns name -> written path.
    """
    def write(item):
        name, df = item
        keys = list((sort_keys or {}).get(name) or [df.columns[0]])
        path = f"{folder.rstrip('/')}/{name}"
        csv_sink(df.coalesce(1).sortWithinPartitions(*keys), path, single_file=True, compression="none")
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(write, list(tables.items())))


def replace_files(spark: SparkSession, exports: Mapping[str, str], folder: str) -> dict[str, str]:
    """Put each new single-file export (name -> path) at ``folder/<name>/part-00000.csv``.

    A file of that name, left by an earlier run, is overwritten; nothing else in
    the folder changes.  The exports are moved, not copied.  Returns name -> new folder.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    placed = {}
    for name, path in exports.items():
        source, draft = hadoop_path(spark, path)
        [part] = [f.getPath() for f in source.listStatus(draft) if f.getPath().getName().startswith("part-")]
        placed[name] = f"{folder.rstrip('/')}/{name}"
        target, place = hadoop_path(spark, f"{placed[name]}/part-00000.csv")
        hadoop.FileUtil.copy(source, part, target, place, True, True, spark.sparkContext._jsc.hadoopConfiguration())
    return placed


def quarantine_sink(df: DataFrame, path: str) -> str:
    """Write rejected rows (with their reason) as Parquet into a new folder."""
    df.write.parquet(path)
    return path

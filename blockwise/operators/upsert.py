"""Latest-row-per-key tables and idempotent upserts into them.

``latest_per_key`` keeps, per key, every distinct row that carries the
greatest rank.  The winning rank per key is aggregated from the key and rank
alone (two-phase, so a hot key is combined before the shuffle) and joined
back.  Whole rows are shuffled once, by key: repeated rows share a key, so they
are removed where they lie.

``upsert_latest`` maintains such a table on storage without a transactional
table format.  Rows are placed in buckets by the hash of their key that also deals
rows out to tasks, so each task of a merge writes to one bucket and no further
shuffle is needed.  A merge
reads and rewrites only the buckets that its batch touches, into a new folder
``version=<n>`` that Spark's ``_SUCCESS`` marker commits as a whole; readers
take every bucket from the newest committed version that holds it.  Merging is
a pure function of (current table, batch), and the latest-row rule is
associative, commutative and idempotent, so applying batches in any order, or
one twice, gives the same table; a merge stopped before its commit leaves no
visible trace and is simply run again.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.runtime import hadoop_path, path_exists

# Buckets of a new table; an existing table keeps the number it was made with.
KEY_BUCKETS = 64

# The folder that tells the number of buckets also tells the hash; tables made with the second keep it.
_HASHES = {"hash_buckets": F.hash, "key_buckets": F.xxhash64}
_COUNT_COLUMN = "hash_buckets"
_BUCKET_COLUMN = "key_bucket"


def latest_per_key(df: DataFrame, key: str | list[str], rank: Column) -> DataFrame:
    """Distinct rows whose ``rank`` is the greatest among their key's rows.

    ``rank`` must be non-null and orderable (a struct works).  All distinct
    rows sharing the winning rank are kept; exact repeats are kept once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranked = df.withColumn("__rank", rank)
    best = ranked.groupBy(*keys).agg(F.max("__rank").alias("__best"))
    # not an equality, which would join, and so shuffle, by the rank as well
    joined = ranked.join(best, keys, "inner").filter(F.col("__rank") >= F.col("__best"))
    return joined.select(*df.columns).distinct()


@dataclass(frozen=True)
class StoredTable:
    """What is committed under a table's path: per bucket, its newest version and folder."""

    next_version: int = 0
    buckets: int | None = None
    folders: dict[int, tuple[int, str]] = field(default_factory=dict)
    layout: str = _COUNT_COLUMN

    def bucket_of(self, key: str | list[str]) -> Column:
        """The bucket of a row's key."""
        keys = [key] if isinstance(key, str) else list(key)
        return F.pmod(_HASHES[self.layout](*keys), F.lit(self.buckets)).cast("int")


def _numbered(fs, folder, name: str) -> dict[int, object]:
    """Sub-folders called ``<name>=<number>``, by number."""
    found = {}
    for status in fs.listStatus(folder):
        match = re.fullmatch(rf"{name}=(\d+)", status.getPath().getName())
        if match:
            found[int(match.group(1))] = status.getPath()
    return found


def stored_table(spark: SparkSession, path: str) -> StoredTable:
    """List the committed buckets of a table written by :func:`upsert_latest`."""
    fs, root = hadoop_path(spark, path)
    if not fs.exists(root):
        return StoredTable()
    versions = _numbered(fs, root, "version")
    count, folders, layout = None, {}, _COUNT_COLUMN
    for version, folder in sorted(versions.items()):
        if path_exists(spark, f"{folder}/_SUCCESS"):
            for name in _HASHES:
                for count, inner in _numbered(fs, folder, name).items():
                    layout = name
                    for bucket, place in _numbered(fs, inner, _BUCKET_COLUMN).items():
                        folders[bucket] = (version, str(place))
    # an unfinished merge keeps its number, so its folder is never written again
    return StoredTable(max(versions, default=-1) + 1, count, folders, layout)


def read_latest_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The current rows of a table written by :func:`upsert_latest`; None before its first rows."""
    folders = [folder for _, folder in stored_table(spark, path).folders.values()]
    if not folders:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*folders)


def upsert_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str | list[str],
    rank: Column,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Merge ``batch`` into the latest-row table at ``path`` and return the new table.

    The result holds, per key, the distinct rows with the greatest ``rank``
    over the old table and the batch together.  ``buckets`` counts when the
    table is new.
    """
    stored = stored_table(spark, path)
    stored = replace(stored, buckets=stored.buckets or buckets)
    combined = batch
    if stored.folders:
        # at most one row per bucket
        touched = [r[0] for r in batch.select(stored.bucket_of(key)).distinct().collect()]
        current = [stored.folders[b][1] for b in touched if b in stored.folders]
        if current:
            combined = spark.read.schema(batch.schema).parquet(*current).unionByName(batch)
    # a multiple of the buckets, so that the rows of a task share their bucket
    tasks = stored.buckets * math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / stored.buckets)
    keys = [key] if isinstance(key, str) else list(key)
    placed = latest_per_key(combined.repartition(tasks, *keys), key, rank).withColumns(
        {stored.layout: F.lit(stored.buckets), _BUCKET_COLUMN: stored.bucket_of(key)}
    )
    placed.write.partitionBy(stored.layout, _BUCKET_COLUMN).parquet(f"{path.rstrip('/')}/version={stored.next_version}")
    table = read_latest_table(spark, path, batch.schema)
    return table if table is not None else spark.createDataFrame([], batch.schema)

"""Reading corpus tables and writing intermediate results to the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.runtime import hadoop_path, shared_dir

# The characters that separate words and pad lines.
BLANKS = "\t\n\v\f\r "
# Folders written by this process, by their unique names.
_WRITTEN: dict[str, str] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder, on any file system Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder in the folder that all executors share."""
    return f"{shared_dir(spark).rstrip('/')}/blockwise-llm/{name}-{uuid.uuid4().hex[:12]}"


def discard(written: DataFrame) -> None:
    """Delete the folder of a table that ``materialise`` wrote in this process, once nothing reads it any more."""
    for folder in {file.rsplit("/", 1)[0] for file in written.inputFiles()}:
        name = folder.rsplit("/", 1)[1]
        if name in _WRITTEN:
            files, place = hadoop_path(written.sparkSession, _WRITTEN.pop(name))
            files.delete(place, True)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return a reader of what was written.

    The result no longer depends on the steps before it, so a lost executor
    costs no recomputation, and both sides of a later join are plain scans whose
    skewed keys adaptive execution can split.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    _WRITTEN[path.rsplit("/", 1)[1]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(column: str, buckets: int) -> Column:
    """``crc32(id as text) mod buckets``: a fold that any engine can recompute."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(buckets)

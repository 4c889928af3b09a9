"""Session-level helpers: where jobs write, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a dimension table is shipped to every executor.
# 2 million narrow rows stay well below the default 8 GB broadcast cap.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Byte bound for broadcasting a derived table whose size is bounded analytically.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

_OUTPUT_CONF = "blockwise.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and job outputs.

    The folder is the session's checkpoint directory (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``).  When a local-mode session has none
    configured, a fresh temporary folder is created and registered, which is
    only sensible on a single machine; a cluster session without a checkpoint
    directory is an error, because executors could not see a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so checkpoints and outputs survive executor loss"
        )
    folder = tempfile.mkdtemp(prefix="blockwise-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's written outputs.

    ``blockwise.output.dir`` in the session configuration wins; otherwise the
    outputs live under the shared checkpoint folder.
    """
    root = spark.conf.get(_OUTPUT_CONF, None)
    if not root:
        root = _join(shared_dir(spark), "blockwise-output")
    return _join(root, *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under ``output_dir`` for one run of a job."""
    return output_dir(spark, *parts, uuid.uuid4().hex[:12])


def _join(root: str, *parts: str) -> str:
    out = root.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return a reader of it.

    What is read back stays as it was computed, however often and in whatever
    plan it is used.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that Spark would use for ``path``, and the path as its object.

    A path without a scheme lies on the cluster's default file system.
    """
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop-compatible file system."""
    fs, found = hadoop_path(spark, path)
    return bool(fs.exists(found))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, on any Hadoop-compatible file system."""
    fs, found = hadoop_path(spark, path)
    return bool(fs.exists(found) and fs.getFileStatus(found).isDirectory())


# Measurements of small inputs, per (application, plan, input file state).
_MEASURED: dict[tuple, object] = {}


def _input_stamp(spark: SparkSession, files: list[str]) -> tuple:
    stamps = []
    for f in files:
        fs, found = hadoop_path(spark, f)
        status = fs.getFileStatus(found)
        stamps.append((f, status.getModificationTime(), status.getLen()))
    return tuple(sorted(stamps))


def measured_once(df: DataFrame, name: str, compute):
    """``compute(df)`` once per session for a given plan and input file state.

    For small, slowly changing inputs (the precinct and zone tables) whose
    measurements - row counts, size bounds - decide broadcasts: the plan's
    semantic hash and the size and modification time of its input files
    form the key, so a changed file is measured again.
    """
    spark = df.sparkSession
    try:
        key = (spark.sparkContext.applicationId, name, df.semanticHash(), _input_stamp(spark, df.inputFiles()))
    except Exception:
        return compute(df)
    if key not in _MEASURED:
        _MEASURED[key] = compute(df)
    return _MEASURED[key]


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it below ``max_rows``.

    The count is one cheap job over a dimension table.  Above the bound the
    frame is returned unhinted and Spark plans a shuffle join (with adaptive
    execution free to broadcast it later from runtime statistics).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df

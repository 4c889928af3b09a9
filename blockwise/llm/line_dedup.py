"""Remove lines that many documents share.

Lines are exploded with their position and a 128-bit hash of their normalised
form, documents are counted per hash, and the lines above the threshold are
dropped everywhere but in the document with the largest id that holds them.  The
remaining lines are put together again by position.

Defined cases: a null or empty text is one empty line; a row is one document, so
repeated rows count and are treated alike; a row without an id counts towards the
threshold but keeps its lines; other columns are carried through untouched,
whatever they are called.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.llm.tables import BLANKS, materialise

_BLANK_BYTES = BLANKS.encode()
_LINES = "doc_id long, text_hash long, position int, h1 long, h2 long, first boolean"


def _line_hasher(min_chars: int):
    """Batches of (doc_id, text_hash, text) to one row per line of at least ``min_chars``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners: list[int] = []
            positions: list[int] = []
            firsts: list[bool] = []
            digests: list[bytes] = []
            texts = batch.column(2)
            for row in range(batch.num_rows):
                text = texts[row].as_py()
                if not text:
                    continue
                seen = set()
                # lower() of bytes changes A-Z only
                for position, line in enumerate(text.encode("utf-8", "replace").lower().split(b"\n")):
                    key = line.strip(_BLANK_BYTES)
                    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
                        continue
                    digest = xxhash.xxh3_128_digest(key)
                    owners.append(row)
                    positions.append(position)
                    firsts.append(digest not in seen)
                    digests.append(digest)
                    seen.add(digest)
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            rows = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows),
                    batch.column(1).take(rows),
                    pa.array(positions, pa.int32()),
                    pa.array(np.ascontiguousarray(halves[:, 0])),
                    pa.array(np.ascontiguousarray(halves[:, 1])),
                    pa.array(firsts, pa.bool_()),
                ],
                names=["doc_id", "text_hash", "position", "h1", "h2", "first"],
            )

    return hashed


def shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Positions of the lines to drop: ``doc_id, text_hash, positions`` (ascending, from 0)."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    lines = materialise(keyed.mapInArrow(_line_hasher(min_chars), _LINES), "lines")
    common = materialise(
        lines.groupBy("h1", "h2")
        .agg(F.count_if("first").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("h1", "h2", "keeper"),
        "common-lines",
    )
    return (
        lines.join(common, ["h1", "h2"])
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("position")).alias("positions"))
    )


def _without(text: Column, positions: Column) -> Column:
    """``text`` without the lines at ``positions``, in time linear in its lines."""

    def cut(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(positions, lambda p: p + 1))
        ends = F.concat(positions, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda s, e: F.slice(lines, s + 1, e - s))), "\n")

    # a one-element transform evaluates the split once for all uses of `lines`
    return F.transform(F.array(F.split(text, "\n", -1)), cut)[0]


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with ``text`` (kept lines), ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping.
    """
    drops = shared_lines(docs, min_chars, min_docs)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    text = F.coalesce(F.col("row")["text"], F.lit(""))
    return rows.join(drops, ["doc_id", "text_hash"], "left").select(
        "row",
        F.when(F.col("positions").isNull(), text).otherwise(_without(text, F.col("positions"))).alias("text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
    )

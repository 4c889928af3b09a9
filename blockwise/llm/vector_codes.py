"""Compress vectors to one byte per part, with codebooks learned by ball k-means.

Vectors become integers and are cut into equal consecutive parts; every part position has
its own codebook, and a part is stored as the index of its nearest entry.  An entry and
the parts assigned to it form a ball.  When the entries have moved, a part at distance d
from its own entry can only have come nearer to entries within 2d of that one, so

* the largest such d, the ball's radius, defines the neighbour entries of the ball,
* parts nearer to their entry than half the way to the closest neighbour, the ball's
  stable core, stay where they are, and
* the others lie in rings, each compared with as many neighbours as its width reaches.

All arithmetic is on integers and exact, so results don't depend on how rows are
partitioned.  Only the codebooks, a few thousand numbers, are held in one place.

Defined cases: vectors that are null, hold null or non-finite components or ones of size
4096 or more, or are of another length than most, take no part; lengths that the parts
don't divide are filled up with zeros; rows without an id come first when the codebooks are
started; with fewer rows than entries the codebooks are smaller; repeated rows get
equal codes; other columns are carried in one struct, whatever they are called.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.tables import discard, materialise

# Integer components stay below 2^22: sums of their products are exact in doubles.
LARGEST = 4096
SCALE = 1024
# Rows assigned at once.
_ROWS = 1 << 16


@dataclass
class CodedVectors:
    """``rows(row, code, error)``: a byte per part and the summed squared distance; ``codebooks[part, entry]``: integer components."""

    rows: DataFrame
    codebooks: np.ndarray


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Between all rows of two arrays of whole numbers."""
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)


def reassigned(parts: np.ndarray, entries: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each of ``parts`` (ties: the first) and its squared distance.

    ``codes`` gives the entry in whose ball each part has been.
    """
    gaps = squared_distances(entries, entries)
    codes, error = codes.copy(), ((parts - entries[codes]) ** 2).sum(axis=1)
    by_ball = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes, minlength=len(entries)))
    balls = [(ball, by_ball[start:end]) for ball, (start, end) in enumerate(zip([0, *ends], ends)) if end > start]
    for ball, members in balls:
        near = np.argsort(gaps[ball], kind="stable")
        # entries that may be as near as the own one; the core has none but that
        reached = np.searchsorted(gaps[ball][near], 4 * error[members], side="right")
        rings = np.ceil(np.log2(np.maximum(reached, 1))).astype(int)
        for ring in np.unique(rings[reached > 1]):
            inside = members[(rings == ring) & (reached > 1)]
            candidates = np.sort(near[: 1 << ring])
            distances = squared_distances(parts[inside], entries[candidates])
            nearest = distances.argmin(axis=1)
            codes[inside], error[inside] = candidates[nearest], distances[np.arange(len(inside)), nearest]
    return codes, error


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``_ROWS`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= _ROWS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _columns(table: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Components as (row, part, position) and codes as (row, part)."""
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    codes = np.frombuffer(b"".join(table["code"].to_pylist()), dtype=np.uint8).astype(np.int64)
    return values.reshape(table.num_rows, parts, -1), codes.reshape(-1, parts)


def _assign(state: DataFrame, codebooks: np.ndarray) -> DataFrame:
    shared, parts = state.sparkSession.sparkContext.broadcast(codebooks.astype(np.float64)), len(codebooks)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches):
            vectors, codes = _columns(table, parts)
            found = [reassigned(vectors[:, p], shared.value[p], codes[:, p]) for p in range(parts)]
            new = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
            error = sum(e for _, e in found).astype(np.int64)
            table = table.set_column(2, "code", pa.array([c.tobytes() for c in new], pa.binary()))
            yield from table.set_column(3, "error", pa.array(error)).to_batches()

    return materialise(state.mapInArrow(assigned, state.schema), "vector-codes")


def _moved(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), dtype=np.int64), np.zeros(parts * entries, dtype=np.int64)
        for table in _tables(batches):
            vectors, codes = _columns(table, parts)
            places = codes + entries * np.arange(parts)
            counts += np.bincount(places.ravel(), minlength=parts * entries)
            for position in range(width):
                sums[:, position] += np.bincount(places.ravel(), vectors[:, :, position].ravel(), parts * entries).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))), pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))],
            names=["place", "position", "total", "count"],
        )

    partial = state.select("row", "vector", "code").mapInArrow(summed, "place long, position long, total long, count long")
    moved = codebooks.reshape(-1, width).copy()
    # one row per number of the codebooks
    for place, position, total, count in partial.groupBy("place", "position").agg(F.sum("total"), F.sum("count")).collect():
        moved[place, position] = total // count
    return moved.reshape(codebooks.shape)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> CodedVectors:
    """Code every row of ``vectors(vec_id, embedding, ...)``.

    The codebooks start as the parts of the rows with the smallest ids and move ``rounds``
    times.  ``entries`` is 256 at most.
    """
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else parts
    others = [c for c in vectors.columns if c != "embedding"]
    usable = (F.size("embedding") == length) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    state = materialise(
        vectors.where(F.coalesce(usable, F.lit(False))).select(
            F.struct(*others).alias("row"), F.concat(whole, F.array_repeat(F.lit(0), -length % parts)).alias("vector"),
            F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error"),
        ),
        "whole-vectors",
    )
    first = [r["vector"] for r in state.orderBy("row.vec_id", "vector").limit(entries).select("vector").collect()]
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, -(-length // parts)).transpose(1, 0, 2)
    if not first:
        return CodedVectors(state.select("row", "code", "error"), codebooks)
    for _ in range(rounds):
        before, state = state, _assign(state, codebooks)
        discard(before)
        codebooks = _moved(state, codebooks)
    before, state = state, _assign(state, codebooks)
    discard(before)
    return CodedVectors(state.select("row", "code", "error"), codebooks)

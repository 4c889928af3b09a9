"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Unit vectors are cut into cells by random projections, several per table, whose values
fall into slots of fixed width.  A query looks into its own cell and then into
neighbouring ones, in the order in which they are likely to hold near vectors: the
closer its projections lie to a slot's edge, the sooner the slot beyond it is
visited.  Candidates of all tables are merged and ranked by their exact cosine.

The tables, their projections, the slots' width and how many cells a query visits are fitted
together on a bounded random sample: of all layouts that reach the wanted recall
there, the one that compares fewest rows.  All rows are indexed.  A crowded cell is dealt
into blocks that separate tasks compare, and every block returns only its best rows.
Queries that meet too few rows in their cells are compared with all rows, block by block.

Defined cases: vectors that are null, zero or of another length than most, or that hold
null or non-finite components, take no part; equal scores are ranked by smaller id;
a row is never its own neighbour; with repeated ids one row is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwise.llm.tables import materialise

# Layouts to choose from.
TABLES = (1, 2, 4, 6)
FUNCTIONS = (1, 2, 3, 4)
WIDTHS = (0.5, 1.0, 2.0)
# Vectors of one cell compared in one task.
BLOCK = 8192
# Wider than twice any projection.
_ALL = 1e6
_SEED = 64
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Layout:
    """Hash tables, projections per table, width of their slots, and cells that a query visits per table."""

    tables: int
    functions: int
    width: float
    probes: int


class CellHasher:
    """Cells of unit vectors in every table, and the cells a query visits, likeliest first."""

    def __init__(self, dimensions: int, tables: int, functions: int, width: float):
        self._shape, self._width = (tables, functions), width
        # the first tables of a larger layout are those of a smaller one
        self._lines = np.random.default_rng(_SEED).standard_normal((tables * functions, dimensions)).T
        self._shifts = np.random.default_rng(_SEED + 1).uniform(0, width, tables * functions)
        self._steps = np.array(list(product((0, -1, 1), repeat=functions)))

    def _slots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        places = ((units @ self._lines + self._shifts) / self._width).reshape(-1, *self._shape)
        slots = np.floor(places)
        return slots.astype(np.int64), places - slots

    @staticmethod
    def _cell(slots: np.ndarray) -> np.ndarray:
        """One number for up to four slot numbers of up to 15 bits each."""
        return ((slots + (1 << 14)) << (15 * np.arange(slots.shape[-1]))).sum(axis=-1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector, one column per table."""
        return self._cell(self._slots(vectors)[0])

    def visited(self, vectors: np.ndarray, probes: int | None = None) -> np.ndarray:
        """Shape (vectors, tables, probes): the cells with the smallest squared distances to the query's place."""
        slots, within = self._slots(vectors)
        costs = np.stack([np.zeros_like(within), within**2, (1 - within) ** 2])  # stay, one down, one up
        total = sum(costs[self._steps[:, k]][:, :, :, k] for k in range(self._shape[1])).transpose(1, 2, 0)
        first = np.argsort(total, axis=-1, kind="stable")[:, :, :probes]
        return self._cell(slots[:, :, None, :] + self._steps[first])


def exact_cosine(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision, the same for equal vectors wherever they are computed."""
    return (vectors * query).sum(axis=1) / (np.sqrt((query * query).sum()) * np.sqrt((vectors * vectors).sum(axis=1)))


def best_rows(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of ``vectors`` to each query, without itself, ties to the smaller id."""
    out = []
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        rough = (part / np.linalg.norm(part, axis=1, keepdims=True)) @ units.T
        rough[query_ids[start : start + 256, None] == ids[None, :]] = -np.inf
        for row, scores in enumerate(rough):
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            near = np.flatnonzero((scores >= least - 1e-9) & (scores > -np.inf))
            exact = exact_cosine(part[row], vectors[near])
            for i in np.lexsort((ids[near], -exact))[:k]:
                out.append((int(query_ids[start + row]), int(ids[near[i]]), float(exact[i])))
    return out


def fit_layout(vectors: np.ndarray, recall: float, k: int) -> tuple[Layout, float]:
    """The layout that finds ``recall`` of the ``k`` nearest of a sample's own queries with fewest comparisons.

    Also returns the share of all rows that a query is compared with, counting a row once for each
    table.  One slot that holds everything is the last resort, and always an option.
    """
    best, least = Layout(1, 1, _ALL, 1), 1.0
    if len(vectors) <= k:
        return best, least
    ids, asked = np.arange(len(vectors)), np.arange(0, len(vectors), 10)
    truth = best_rows(asked, vectors[asked], ids, vectors, k)
    query, found = np.array([q // 10 for q, _, _ in truth]), np.array([v for _, v, _ in truth])
    for functions, width in product(FUNCTIONS, WIDTHS):
        hasher = CellHasher(vectors.shape[1], max(TABLES), functions, width)
        cells, visits = hasher.cells(vectors), hasher.visited(vectors[asked])
        same = visits[query] == cells[found][:, :, None]
        # the visit at which a true neighbour is met in each table, and the rows of every visited cell
        met = np.where(same.any(axis=2), same.argmax(axis=2), visits.shape[2])
        rows = np.empty(visits.shape)
        for t in range(max(TABLES)):
            held, counts = np.unique(cells[:, t], return_counts=True)
            at = np.minimum(np.searchsorted(held, visits[:, t]), len(held) - 1)
            rows[:, t] = np.where(held[at] == visits[:, t], counts[at], 0)
        for tables in TABLES:
            last = np.sort(met[:, :tables].min(axis=1))[int(np.ceil(recall * len(met))) - 1]
            share = rows[:, :tables, : last + 1].sum() / len(asked) / len(vectors)
            if last < visits.shape[2] and share < least:
                best, least = Layout(tables, functions, width, int(last) + 1), share
    return best, least


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Every row times a power of two, so that no square overflows or vanishes; cosines stay the same to the last bit."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _matrix(column: pa.Array) -> np.ndarray:
    return scaled(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1))


def usable(vector: Column, dimensions: int) -> Column:
    """Whether ``vector`` has ``dimensions`` finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, recall: float = 0.97, sample_rows: int = 4000) -> DataFrame:
    """The ``k`` nearest rows of each row of ``vectors(vec_id, embedding)`` for which ``queries`` holds.

    Returns ``query_id, rank, vec_id, score``.  ``sample_rows`` bounds the sample on which the
    layout is fitted to ``recall``.
    """
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    dimensions = lengths["n"] if lengths else 1
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks")
    )
    rows = rows.where(usable(F.col("embedding"), dimensions))
    share = min(1.0, sample_rows / max(1, lengths["count"] if lengths else 1))
    sample = rows.sample(share, seed=5).select("embedding").limit(sample_rows).toPandas()["embedding"]
    layout, _ = fit_layout(scaled(np.array(sample.tolist()).reshape(-1, dimensions)), recall, k)
    probes, visited_cells = layout.probes, layout.tables * layout.probes
    # floats are stored as such; other numbers need a double
    stored = "array<float>" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "array<double>"

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(vec_id, embedding, asks) to the table cells that hold a row and those it visits."""
        hasher = CellHasher(dimensions, layout.tables, layout.functions, layout.width)
        for batch in batches:
            points = _matrix(batch.column(1))
            held = hasher.cells(points)
            asks = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            visits = np.empty((len(points), 0), dtype=np.int64)
            asked = iter(hasher.visited(points[asks], probes).reshape(int(asks.sum()), visited_cells) if asks.any() else visits)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(held)), pa.array([next(asked) if a else None for a in asks], pa.list_(pa.int64()))],
                names=["vec_id", "embedding", "held", "visits"],
            )

    cells = materialise(
        rows.mapInArrow(placed, "vec_id long, embedding array<double>, held array<long>, visits array<long>")
        .dropDuplicates(["vec_id"]).withColumn("embedding", F.col("embedding").cast(stored)),
        "cells",
    )
    held = cells.select("vec_id", "embedding", F.posexplode("held").alias("table", "cell"))
    sizes = materialise(held.groupBy("table", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "cell-sizes")
    index = held.join(sizes, ["table", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    visits = cells.where("visits is not null").select("vec_id", "embedding", F.posexplode("visits").alias("visit", "cell"))
    visits = visits.withColumn("table", F.floor(F.col("visit") / probes).cast("int")).drop("visit")
    # a query visits every block of a cell
    asked = visits.join(sizes, ["table", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compared(own: pa.Table, others: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        found = []
        if own.num_rows and others.num_rows:
            a, b = own.combine_chunks(), others.combine_chunks()
            found = best_rows(
                a["vec_id"].to_numpy(), _matrix(a["embedding"].combine_chunks()), b["own_vec_id"].to_numpy(), _matrix(b["own_embedding"].combine_chunks()), k
            )
        columns = list(zip(*found)) or [()] * 3
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], names=names)

    def best_of(asking: DataFrame, index: DataFrame, keys: list[str]) -> DataFrame:
        """The ``k`` nearest of the rows that share a query's ``keys``."""
        # new names: both sides stem from the same table
        own = index.select(*(F.col(c).alias(f"own_{c}") for c in ("vec_id", "embedding", *keys))).groupBy(*(f"own_{c}" for c in keys))
        found = asking.select("vec_id", "embedding", *keys).groupBy(*keys).cogroup(own).applyInArrow(compared, _FOUND)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    near = materialise(best_of(asked, index, ["table", "cell", "block"]), "near")
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = materialise(cells.where("visits is not null").join(full, "vec_id", "left_anti").select("vec_id", "embedding"), "short-queries")
    if short.isEmpty():
        return near
    blocks = cells.count() // BLOCK + 1
    everywhere = short.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = cells.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return near.join(short, near["query_id"] == short["vec_id"], "left_anti").union(best_of(everywhere, dealt, ["block"]))

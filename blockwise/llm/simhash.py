"""Near-duplicate groups from SimHash fingerprints with pigeonring filtering.

A fingerprint is 64 bits, each the majority over the hashes of a text's word
shingles.  Two fingerprints link when they differ in at most ``max_bits`` bits.

Cut into ``max_bits + 1`` segments laid out as a ring, the fingerprints of a link
have a segment from which every chain of consecutive segments stays within its
proportional share of the allowed bits.  The first segment of such a chain is
therefore equal, and the second differs in at most one bit, so one of its halves is
equal too.  Fingerprints are bucketed on those bits, candidates whose chains
exceed their budgets are pruned, and the rest get the full comparison.

Equal fingerprints are collapsed before the search, crowded buckets are compared
block by block in separate tasks, and each block returns a spanning forest of
its links instead of all pairs, so no group of copies is expanded and no link
between groups is lost.

Defined cases: a null text, or one without words, has fingerprint zero and links
like any other; repeated rows fall into one group; rows without an id get the
component of their fingerprint, null if no row of it has an id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.components import connected_components
from blockwise.llm.tables import BLANKS, materialise

_BITS = 64
_HASH_SEED = 42
# Shingle hashes whose bits are counted at once: 4 MB of bits.
_BLOCK = 65_536
# Fingerprints of one bucket compared within one task; larger buckets are cut.
BUCKET_BLOCK = 4096
# Blanks other than the space, mapped to it before splitting.
_TO_SPACE = bytes.maketrans(BLANKS.encode(), b" " * len(BLANKS))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit SimHash of ``text`` over shingles of ``shingle`` words."""
    words = [w for w in (text or "").encode("utf-8", "replace").lower().translate(_TO_SPACE).split(b" ") if w]
    if not words:
        return 0
    ones = np.zeros(_BITS, dtype=np.int64)
    total = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, _BLOCK):
        part = words[start : start + _BLOCK + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.array([digest(b" ".join(g), _HASH_SEED) for g in grams], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a long holding the 64 bits) for every row."""

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            prints = np.array([fingerprint(texts[i].as_py(), shingle) for i in range(batch.num_rows)], dtype="<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("<i8"))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        printed, "doc_id long, fingerprint long"
    )


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the ``max_bits + 1`` ring segments."""
    count = max_bits + 1
    edges = [round(_BITS * i / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


def _bucket_masks(max_bits: int) -> list[tuple[int, int]]:
    """(start segment, bits that must be equal) of every bucket family."""
    ring = segments(max_bits)
    out = []
    for i, (first, width) in enumerate(ring):
        if len(ring) == 1:
            return [(0, _mask(first, width))]
        a, w = ring[(i + 1) % len(ring)]
        half = w // 2
        out += [(i, _mask(first, width) | _mask(a, half)), (i, _mask(first, width) | _mask(a + half, w - half))]
    return out


def chain_budgets(start: int, max_bits: int) -> list[tuple[int, int]]:
    """(bits covered, differing bits allowed) of each chain from segment ``start``."""
    ring = segments(max_bits)
    mask, out = 0, []
    for length in range(1, len(ring) + 1):
        mask |= _mask(*ring[(start + length - 1) % len(ring)])
        out.append((mask, math.floor(length * max_bits / len(ring))))
    return out


def block_links(prints: np.ndarray, budgets: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``prints`` (unsigned), as index pairs."""
    group = np.arange(len(prints))
    links = []
    for i in range(len(prints) - 1):
        near = np.arange(i + 1, len(prints))
        near = near[group[near] != group[i]]
        differing = prints[near] ^ prints[i]
        for mask, allowed in budgets:  # the last chain covers all bits
            keep = np.bitwise_count(differing & np.uint64(mask)) <= allowed
            near, differing = near[keep], differing[keep]
        for root in np.unique(group[near]):
            links.append((i, int(near[group[near] == root][0])))
            group[group == root] = group[i]
    return links


def _linker(max_bits: int):
    families = _bucket_masks(max_bits)
    budgets = [chain_budgets(start, max_bits) for start, _ in families]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (family, unit, doc_id, fingerprint), all rows of a unit side by side."""
        rest = np.empty((0, 4), dtype=np.int64)

        def edges(rows: np.ndarray) -> pa.RecordBatch:
            found = []
            ends = np.flatnonzero(np.any(rows[1:, :2] != rows[:-1, :2], axis=1)) + 1
            starts = np.concatenate([[0], ends])
            ends = np.concatenate([ends, [len(rows)]])
            for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                for i, j in block_links(rows[a:b, 3].astype(np.uint64), budgets[rows[a, 0]]):
                    found.append((rows[a + i, 2], rows[a + j, 2]))
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)])
            if not len(rows):
                continue
            open_unit = np.all(rows[:, :2] == rows[-1, :2], axis=1)
            cut = len(rows) - int(open_unit.sum())
            if cut:
                yield edges(rows[:cut])
            rest = rows[cut:]
        if len(rest):
            yield edges(rest)

    return linked


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect the distinct ``prints(doc_id, fingerprint)`` within ``max_bits``."""
    families = F.array(
        *(
            F.struct(F.lit(k).alias("family"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
            for k, (_, mask) in enumerate(_bucket_masks(max_bits))
        )
    )
    keyed = prints.select("doc_id", "fingerprint", F.inline(families))
    sizes = materialise(keyed.groupBy("family", "bits").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    # A crowded bucket is dealt into blocks; each pair of blocks is one unit of work.
    blocks = F.ceil(F.col("size") / BUCKET_BLOCK).cast("int")
    block = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    units = (
        keyed.join(sizes, ["family", "bits"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.col("family").cast("long").alias("family"),
            F.xxhash64("bits", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
            "doc_id",
            "fingerprint",
        )
    )
    return (
        units.repartition("family", "unit").sortWithinPartitions("family", "unit").mapInArrow(_linker(max_bits), "a long, b long")
    )


def _signed(value: int) -> int:
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, itself included.
    """
    prints = materialise(fingerprints(docs, shingle), "fingerprints")
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.where("doc_id is not null"), max_bits))
    labelled = materialise(
        distinct.join(groups, F.col("doc_id") == F.col("node"), "left").select(
            "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
        ),
        "fingerprint-components",
    )
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")

"""Pack documents into fixed-length token sequences, neighbours along a Hilbert curve.

A document's token counts are hashed into a vector, the vector is projected to a
few dimensions, and the position of that point on a Hilbert curve is the
document's sort key: documents with similar wording lie close together.  The
table is range-partitioned and sorted by the key, and each partition's tokens are
cut into sequences in that order, so a sequence holds related documents.

Only full sequences and sequences whose length is a power of two are made: the last
tokens of a partition fill ever smaller powers of two, and nothing is padded.

Defined cases: a null or empty text is the end token alone; repeated rows are packed
as often as they occur; documents of any length are cut where a sequence ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.bpe import read_tokenizer, text_encoding
from blockwise.llm.tables import scratch_path
from blockwise.llm.words import PerWorker

BUCKETS = 4096
DIMENSIONS = 3
BITS = 16
_SEED = 20_021
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer ``cells`` (rows of coordinates of ``bits`` bits)."""
    x = cells.astype(np.int64).copy()
    dimensions = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dimensions):
            high = (x[:, d] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[:, 0] ^ x[:, d]) & low)
            x[:, 0] ^= np.where(high, low, swap)
            x[:, d] ^= swap
    for d in range(1, dimensions):
        x[:, d] ^= x[:, d - 1]
    turned = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[:, -1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned[:, None]
    key = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(dimensions):
            key = key << 1 | (x[:, d] >> level & 1)
    return key


def curve_cells(documents: list[np.ndarray]) -> np.ndarray:
    """Grid cells of documents given as token id arrays."""
    projection = np.random.default_rng(_SEED).standard_normal((BUCKETS, DIMENSIONS))
    points = np.zeros((len(documents), DIMENSIONS))
    for row, ids in enumerate(documents):
        buckets = (ids.astype(np.uint32) * np.uint32(2_654_435_761)) >> np.uint32(20)
        vector = np.sqrt(np.bincount(buckets, minlength=BUCKETS))
        points[row] = vector @ projection / np.linalg.norm(vector)
    top = (1 << BITS) - 1
    return np.clip((points + 4) / 8 * top, 0, top).astype(np.int64)


def _packer(sequence_tokens: int, width: str):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches of (doc_id, ids) in curve order to pieces of sequences."""
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []  # of the sequence being filled
        room = sequence_tokens
        pieces: list[tuple] = []

        def close(parts: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, total, ids in parts:
                pieces.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def batch_of_pieces() -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * 7
            names = [c.split()[0] for c in _PIECES.split(", ")]
            pieces.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        for batch in batches:
            for row in range(batch.num_rows):
                doc, ids = batch.column(0)[row].as_py(), np.frombuffer(batch.column(1)[row].as_py(), dtype=width)
                start = 0
                while start < len(ids):
                    part = ids[start : start + room]
                    waiting.append((doc, start, len(ids), part))
                    start += len(part)
                    room -= len(part)
                    if not room:
                        close(waiting)
                        waiting, room = [], sequence_tokens
            yield batch_of_pieces()
        left = sequence_tokens - room
        while left:
            size, parts = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                doc, start, total, ids = waiting.pop(0)
                parts.append((doc, start, total, ids[:size]))
                if len(ids) > size:
                    waiting.insert(0, (doc, start + size, total, ids[size:]))
                size -= len(parts[-1][3])
            close(parts)
        yield batch_of_pieces()

    return packed


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` and ``length`` give the piece within its document's ``doc_tokens`` ids
    (end token included), ``sequence_id`` and ``offset`` its place; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    encoder = PerWorker(text_encoding, read_tokenizer(tokenizer_file))
    width = "<u2" if encoder.get().max_token_value < 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(encoder)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.get().encode_to_numpy
        for batch in batches:
            ids = [np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype(width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hilbert_keys(curve_cells(ids), BITS)), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["doc_id", "curve_key", "ids"],
            )

    schema = "doc_id long, curve_key long, ids binary"
    path = scratch_path(spark, "tokens")
    tokens = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(keyed, schema)
    tokens.write.option("compression", "zstd").parquet(path)
    order = ["curve_key", "doc_id"]
    return (
        spark.read.schema(schema)
        .parquet(path)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "ids")
        .mapInArrow(_packer(sequence_tokens, width), _PIECES)
    )

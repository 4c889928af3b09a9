"""Align the tokens of two tokenizers over the same bytes, and count which tokens meet.

Where tokens of both end at the same byte, the text falls into groups.  Within a group,
tokens that share bytes are linked.  A stretch of a document is a fragment: what lies
before its first common end is open to the left, what lies after its last one is open to
the right, and the groups between are closed.  Two neighbouring fragments join into one by
aligning only the tokens that meet in the middle.  Joining is associative, so long documents
are cut into byte ranges, aligned by many tasks, and put together in a tree.

A range begins, for each tokenizer, at the next place where its tokens are certain to
end: these places differ between the two, and no token depends on the cut.

Defined cases: a null or empty text has no tokens, nor has one that the second tokenizer
doesn't reproduce byte by byte; repeated rows count as often as they occur; rows without
an id are aligned like others; an empty table gives an empty result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.bpe import WHITE_SPACE, ForcedBoundaryBpe, read_tokenizer, text_encoding
from blockwise.llm.tables import materialise
from blockwise.llm.words import PerWorker

SPACE = "▁"
# Longer texts are cut into ranges of about so many characters.
RANGE = 1 << 16
# Neighbouring fragments joined in one task.
FAN_IN = 32
_LONGEST_TEXT = 1 << 31
# Token pairs whose counts are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000
# Distinct pairs that a task counts before it hands them on.
_HELD_PAIRS = 4_000_000
# Rows aligned or looked up together, and rows counted together.
_ROWS = 256
_COUNTED_ROWS = 2048
# Between letters and digits, and before white space that follows another character, byte-level BPE always cuts.
_CERTAIN_CUT = regex.compile(rf"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])|(?<=\p{{L}})(?=\p{{N}})|(?<=\p{{N}})(?=\p{{L}})")


class PieceEncoder:
    """Encoder made from the bytes of a sentencepiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        names = [self._model.id_to_piece(i) for i in ids]
        self.tokens = [bytes([int(n[3:-1], 16)]) if self._model.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in zip(ids, names)]
        plain = [n for i, n in zip(ids, names) if not (self._model.is_byte(i) or self._model.is_control(i) or self._model.is_unknown(i))]
        # merging only builds vocabulary pieces, so it never crosses other pairs
        self._joined = {pair for n in plain for pair in zip(n, n[1:])}
        if any("\n" in n for n in plain) or any(b == SPACE != a for a, b in self._joined):
            raise ValueError("only models without pieces that cross lines or words are supported")
        self._fence = len(self._model.encode("\n"))

    def encode(self, text: str) -> list[int] | None:
        """Ids of ``text`` without a space put before it; None where they don't give its bytes again."""
        # behind a line break the model puts no space
        ids = self._model.encode("\n" + text)[self._fence :]
        return ids if b"".join(map(self.tokens.__getitem__, ids)) == text.encode() else None

    def next_cut(self, text: str, start: int) -> int:
        """The first place from ``start`` on where a piece is certain to end."""
        for i in range(max(start, 1), len(text)):
            if (text[i - 1].replace(" ", SPACE), text[i].replace(" ", SPACE)) not in self._joined:
                return i
        return len(text)


@dataclass
class Stretch:
    """Neighbouring tokens of both tokenizers; the second's begin ``shift`` bytes after the first's."""

    shift: int
    a: np.ndarray
    b: np.ndarray

    def __add__(self, other: Stretch) -> Stretch:
        return Stretch(self.shift, np.concatenate([self.a, other.a]), np.concatenate([self.b, other.b]))


class Groups(NamedTuple):
    """Closed groups as ``a1,a2|b1;...`` (each ends in ``;``), their numbers of tokens, and a number for every linked pair."""

    text: str
    n_a: int
    n_b: int
    links: bytes


def _chained(parts: list[Groups]) -> Groups:
    if not parts:
        return NO_GROUPS
    texts, n_a, n_b, links = zip(*parts)
    return Groups("".join(texts), sum(n_a), sum(n_b), b"".join(links))


NO_GROUPS = Groups("", 0, 0, b"")


@dataclass
class Fragment:
    """``head`` ends and ``tail`` begins at a common end; without one, all tokens are in ``head`` and ``tail`` is None."""

    head: Stretch
    closed: Groups
    tail: Stretch | None


class Aligner:
    """Both tokenizers, and the algebra of fragments over their ids."""

    def __init__(self, bpe_file: str, piece_model: bytes):
        bpe, self.pieces = ForcedBoundaryBpe(bpe_file), PieceEncoder(piece_model)
        self._encode = text_encoding(bpe_file, special_tokens=False).encode_to_numpy
        self._sizes = [np.array([len(t) for t in tokens]) for tokens in (bpe.tokens, self.pieces.tokens)]
        a, b = map(len, self._sizes)
        self.link_type = "<u4" if a * b <= 1 << 32 else "<i8"
        # a token's text in a group, without and with the mark that ends its side
        self._names = [f"{i}{end}" for i in range(a) for end in ",|"] + [f"{i}{end}" for i in range(b) for end in ",;"]
        self.no_tokens = Stretch(0, np.empty(0, np.int64), np.empty(0, np.int64))
        #: Text begins at a common end.
        self.start = Fragment(self.no_tokens, NO_GROUPS, self.no_tokens)

    def _ends(self, tokens: Stretch) -> tuple[np.ndarray, np.ndarray]:
        return np.cumsum(self._sizes[0][tokens.a]), np.cumsum(self._sizes[1][tokens.b]) + tokens.shift

    def stretch(self, text: str, piece_text: str, shift: int = 0) -> Stretch | None:
        """The tokens of a range of text; None when the second tokenizer alters it."""
        pieces = self.pieces.encode(piece_text)
        if pieces is None:
            return None
        return Stretch(shift, self._encode(text).astype(np.int64), np.array(pieces, dtype=np.int64))

    def groups(self, tokens: Stretch) -> Groups:
        """All groups of a stretch that begins and ends at common ends."""
        (a_ends, b_ends), n_a, n_b = self._ends(tokens), len(tokens.a), len(tokens.b)
        if not n_a:
            return NO_GROUPS
        # by byte: whether a token ends there
        ends_a, ends_b = np.zeros(a_ends[-1] + 1, bool), np.zeros(a_ends[-1] + 1, bool)
        ends_a[a_ends], ends_b[b_ends] = True, True
        ends, common = np.flatnonzero(ends_a | ends_b), ends_a & ends_b
        # every interval between two ends lies in one token of each side: a link
        a, b = (np.cumsum(e[ends]) - e[ends] for e in (ends_a, ends_b))
        links = (tokens.a[a] * len(self._sizes[1]) + tokens.b[b]).astype(self.link_type)
        # in a group, the first side's tokens come before the second's
        a_last, b_last, last = common[a_ends], common[b_ends], common[ends]
        a_before, b_before = np.append(0, a[last] + 1), np.append(0, b[last] + 1)
        names = np.empty(n_a + n_b, np.int64)
        names[np.arange(n_a) + b_before[np.cumsum(a_last) - a_last]] = 2 * tokens.a + a_last
        names[np.arange(n_b) + a_before[np.cumsum(b_last) - b_last + 1]] = 2 * (len(self._sizes[0]) + tokens.b) + b_last
        return Groups("".join(map(self._names.__getitem__, names.tolist())), n_a, n_b, links.tobytes())

    def fragment(self, tokens: Stretch) -> Fragment:
        """What a stretch shows by itself."""
        a_ends, b_ends = self._ends(tokens)
        _, a, b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        if not len(a):
            return Fragment(tokens, NO_GROUPS, None)

        def part(a_from, a_to, b_from, b_to) -> Stretch:
            return Stretch(0, tokens.a[a_from:a_to], tokens.b[b_from:b_to])

        head = part(0, a[0] + 1, 0, b[0] + 1)
        head.shift = tokens.shift
        return Fragment(head, self.groups(part(a[0] + 1, a[-1] + 1, b[0] + 1, b[-1] + 1)), part(a[-1] + 1, None, b[-1] + 1, None))

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches."""
        if left.tail is None:
            middle = self.fragment(left.head + right.head)
            head, closed = middle.head, middle.closed
        else:
            middle = self.fragment(left.tail + right.head)
            if middle.tail is None:
                return Fragment(left.head, left.closed, middle.head)
            head, closed = left.head, _chained([left.closed, self.groups(middle.head), middle.closed])
        return Fragment(head, _chained([closed, right.closed]), middle.tail if right.tail is None else right.tail)

    def ranges(self, text: str, size: int) -> Iterator[tuple[str, str, int]]:
        """``text`` cut about every ``size`` characters: the range of each tokenizer, and the bytes between their beginnings."""
        cuts = [(0, 0)]
        for start in range(size, len(text), size):
            found = _CERTAIN_CUT.search(text, start)
            cuts.append((max(cuts[-1][0], found.start() if found else len(text)), max(cuts[-1][1], self.pieces.next_cut(text, start))))
        for (a, b), (a_end, b_end) in zip(cuts, [*cuts[1:], (len(text), len(text))]):
            yield text[a:a_end], text[b:b_end], len(text[a:b].encode()) - len(text[b:a].encode())


_GROUPS = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
_FRAGMENT = "key long, doc_id long, n long, fragment binary"


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    """Columns as Arrow arrays or lists, named and typed by ``schema``."""
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields]
    )


def _groups_batch(ids: pa.Array | list, found: list[Groups]) -> pa.RecordBatch:
    sizes = [[g.n_a for g in found], [g.n_b for g in found], [g.text.count(";") for g in found]]
    # the last group needs no mark behind it
    return _batch(_GROUPS, [ids, *sizes, [g.text[:-1] for g in found], [g.links for g in found]])


class TokenizerPair:
    """A byte-level BPE file and a sentencepiece BPE model, read by the caller."""

    def __init__(self, bpe_file: str, piece_file: str):
        with open(piece_file, "rb") as file:
            self.encoders = PerWorker(Aligner, read_tokenizer(bpe_file), file.read())
        self.link_type = self.encoders.get().link_type
        self.second_ids = len(self.encoders.get().pieces.tokens)


def align(docs: DataFrame, tokenizers: TokenizerPair, range_size: int = RANGE) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` for every row of ``docs(doc_id, text)``.

    The first tokenizer encodes a space and the text, the second the text, before which it
    puts a space itself.  ``groups`` has the ids of both as ``a1,a2|b1;a3|b2,b3``; ``links``
    holds a number for every linked pair, for ``count_links``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers.encoders)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value.get()
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part, found = batch.slice(start, _ROWS), []
                for text in part.column(1).to_pylist():
                    tokens = aligner.stretch(" " + text, " " + text) if text else None
                    found.append(aligner.groups(tokens) if tokens else NO_GROUPS)
                yield _groups_batch(part.column(0), found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value.get()
        for batch in batches:
            for row in range(batch.num_rows):
                key, doc, text = (c[row].as_py() for c in batch.columns)
                for n, (a, b, shift) in enumerate(aligner.ranges(" " + text, range_size)):
                    yield _batch(ranges, [[key], [doc], [n], [a], [b], [shift]])

    def fragmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value.get()
        for batch in batches:
            for row in range(batch.num_rows):
                key, doc, n, a, b, shift = (c[row].as_py() for c in batch.columns)
                tokens = aligner.stretch(a, b, shift)
                yield _batch(_FRAGMENT, [[key], [doc], [n], [pickle.dumps(tokens and aligner.fragment(tokens))]])

    def joined(rows: pa.Table) -> tuple[list, Fragment | None]:
        """Neighbouring fragments of one document to their place and fragment."""
        rows = rows.sort_by("n")
        parts = [pickle.loads(f) for f in rows["fragment"].to_pylist()]
        place = [rows["key"][0].as_py(), rows["doc_id"][0].as_py(), rows["n"][0].as_py() // FAN_IN]
        return place, None if any(p is None for p in parts) else reduce(shared.value.get().join, parts)

    def branch(rows: pa.Table) -> pa.Table:
        (key, doc, n), fragment = joined(rows)
        return pa.Table.from_batches([_batch(_FRAGMENT, [[key], [doc], [n], [pickle.dumps(fragment)]])])

    def root(rows: pa.Table) -> pa.Table:
        (_, doc, _), fragment = joined(rows)
        aligner = shared.value.get()
        return pa.Table.from_batches([_groups_batch(pa.array([doc], pa.int64()), [aligner.join(aligner.start, fragment).closed if fragment else NO_GROUPS])])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    long = F.coalesce(F.length("text") > range_size, F.lit(False))
    ranges = "key long, doc_id long, n long, a string, b string, shift long"
    parts = rows.where(long).select(F.monotonically_increasing_id().alias("key"), "doc_id", "text").mapInArrow(cut, ranges)
    parts = parts.repartition("key", "n").mapInArrow(fragmented, _FRAGMENT)
    reach = range_size * FAN_IN
    while reach < _LONGEST_TEXT:
        parts, reach = parts.groupBy("key", F.floor(F.col("n") / FAN_IN)).applyInArrow(branch, _FRAGMENT), reach * FAN_IN
    return rows.where(~long).mapInArrow(whole, _GROUPS).union(parts.groupBy("key").applyInArrow(root, _GROUPS))


def _pair_counter(link_type: str):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links to this task's counts of their pairs."""
        pairs, times = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _COUNTED_ROWS):
                links = np.frombuffer(b"".join(batch.column(0).slice(start, _COUNTED_ROWS).to_pylist()), dtype=link_type)
                new, counts = np.unique(links, return_counts=True)
                pairs, place = np.unique(np.concatenate([pairs, new.astype(np.int64)]), return_inverse=True)
                times = np.bincount(place, np.concatenate([times, counts]), len(pairs)).astype(np.int64)
                if len(pairs) >= _HELD_PAIRS:
                    yield _batch("pair long, times long", [pa.array(pairs), pa.array(times)])
                    pairs, times = pairs[:0], times[:0]
        yield _batch("pair long, times long", [pa.array(pairs), pa.array(times)])

    return counted


def _pairs_by_row(link_type: str):
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(key, links) to each row's distinct pairs and how often it has them."""
        for batch in batches:
            for row in range(batch.num_rows):
                pairs, n = np.unique(np.frombuffer(batch.column(1)[row].as_py(), dtype=link_type), return_counts=True)
                yield _batch("key long, pair long, n long", [[batch.column(0)[row].as_py()] * len(pairs), pa.array(pairs.astype(np.int64)), pa.array(n)])

    return paired


def count_pairs(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """``pair, times, best``: how often a pair is linked in all rows, and whether no pair with its second id is more often."""
    counts = aligned.select("links").mapInArrow(_pair_counter(tokenizers.link_type), "pair long, times long")
    counts = counts.groupBy("pair").agg(F.sum("times").alias("times"))
    counts = materialise(counts.withColumn("second", F.col("pair") % tokenizers.second_ids), "pair-counts")
    # one row per id of the second vocabulary
    most = F.broadcast(counts.groupBy("second").agg(F.max("times").alias("most")))
    return materialise(counts.join(most, "second").select("pair", "times", (F.col("times") == F.col("most")).alias("best")), "pairs")


def count_links(aligned: DataFrame, tokenizers: TokenizerPair, max_broadcast: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` instead of ``links``.

    A link's count is how often its two ids are linked in the whole table; ``count_sum`` adds
    them up, and ``n_best`` counts the links that no other partner of their second id
    exceeds.  Up to ``max_broadcast`` distinct pairs are looked up in every task; more
    are joined by a shuffle.
    """
    spark = aligned.sparkSession
    rows = materialise(aligned.withColumn("key", F.monotonically_increasing_id()), "aligned")
    pairs, link_type = count_pairs(rows, tokenizers), tokenizers.link_type
    keep = [c for c in rows.columns if c not in ("links", "key")]
    if pairs.count() > max_broadcast:
        linked = rows.select("key", "links").mapInArrow(_pairs_by_row(link_type), "key long, pair long, n long").join(pairs, "pair")
        sums = linked.groupBy("key").agg(
            F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("times")).alias("count_sum"),
        )
        totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
        return rows.join(sums, "key", "left").select(*keep, *totals)
    table = pairs.orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "times", "best")))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, times, best = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                links = [np.frombuffer(x, dtype=link_type) for x in part.column(part.num_columns - 1).to_pylist()]
                at = np.searchsorted(pair, np.concatenate(links).astype(np.int64))
                ends = np.cumsum([0, *map(len, links)])
                sums = [np.concatenate([[0], np.cumsum(of)])[ends] for of in (np.ones(len(at), np.int64), best[at].astype(np.int64), times[at])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(np.diff(s)) for s in sums)], names=[*keep, "n_links", "n_best", "count_sum"]
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(keep).schema)
    return rows.select(*keep, "links").mapInArrow(looked_up, schema + ", n_links long, n_best long, count_sum long")

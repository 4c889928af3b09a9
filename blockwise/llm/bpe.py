"""Byte-level BPE encoding by forced-boundary splitting, and decoding.

Merging only ever builds vocabulary tokens, so two neighbouring bytes that appear side
by side in no token can never end up in one: the text may be cut between them
with certainty.  Fragments between such cuts are encoded on their own and their
ids concatenated.  In vocabularies learned from pre-split text, every byte
before a space is such a cut, so a text falls into words, whose ids are
remembered; new words are pre-split by the tokenizer's pattern, cut at the
remaining forced pairs, and each fragment is merged by itself.

Results equal those of the ``tokenizers`` library for byte-level BPE files without
normaliser, prefix space or dropout; other files are rejected.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.words import PerWorker, WordCache

# The pre-split pattern of byte-level BPE tokenizers.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Unicode white space: a cut before a space is only taken after other characters.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

def _pair(merge: str | list[str]) -> list[str]:
    return merge.split(" ") if isinstance(merge, str) else merge


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ForcedBoundaryBpe:
    """Encoder and decoder made from the text of a byte-level BPE tokenizer file."""

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        model, splitter = loaded["model"], loaded.get("pre_tokenizer") or {}
        if (
            model.get("type") != "BPE"
            or loaded.get("normalizer")
            or model.get("dropout")
            or model.get("ignore_merges")
            or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)
        ):
            raise ValueError("only byte-level BPE files without normaliser, prefix space and dropout are supported")
        to_byte = byte_characters()
        vocabulary = {bytes(to_byte[c] for c in t): i for t, i in model["vocab"].items() if all(c in to_byte for c in t)}
        self.tokens: list[bytes] = [b""] * (1 + max([*model["vocab"].values(), *(t["id"] for t in loaded["added_tokens"])]))
        for token, i in vocabulary.items():
            self.tokens[i] = token
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        for content, i in self.special.items():
            self.tokens[i] = content.encode()
        self._special_pattern = re.compile("|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        merged = [vocabulary[b"".join(bytes(to_byte[c] for c in part) for part in _pair(m))] for m in model["merges"]]
        special = set(self.special.values())
        self.ranks = plain = {t: i for t, i in vocabulary.items() if i not in special}
        if merged != sorted(merged) or len(merged) + 256 != len(plain):
            raise ValueError("token ids must follow the order of the merges")
        # its pattern takes a fragment whole: the text is split here
        self._merge = tiktoken.Encoding("fragments", pat_str=r"[\s\S]+", mergeable_ranks=plain, special_tokens={}).encode_ordinary
        self._joined = {pair for token in plain for pair in zip(token, token[1:])}
        word_then_space = re.compile(f"[^{WHITE_SPACE}] ")
        self._words_end_at_space = not any(word_then_space.search(t.decode("utf-8", "replace")) for t in plain)
        self._pieces = regex.compile(PATTERN)
        self._after_space = WordCache(lambda word: self._encode_part(" " + word))
        self._pieces_met = WordCache(lambda piece: array("I", self._encode_piece(piece)).tobytes())
        self._spaced_out = [c + " " for c in WHITE_SPACE]

    def fragments(self, piece: str) -> list[str]:
        """``piece`` cut between every two characters whose adjoining bytes no token joins."""
        data = piece.encode()
        if all(map(self._joined.__contains__, zip(data, data[1:]))):
            return [piece]
        out, start = [], 0
        for i in range(1, len(data)):
            # bytes 0x80 to 0xBF continue a character
            if (data[i - 1], data[i]) not in self._joined and data[i] & 0xC0 != 0x80:
                out.append(data[start:i].decode())
                start = i
        return [*out, data[start:].decode()]

    def _encode_piece(self, piece: str) -> list[int]:
        return [i for fragment in self.fragments(piece) for i in self._merge(fragment)]

    def _encode_part(self, part: str) -> bytes:
        return array("I", [i for piece in self._pieces.findall(part) for i in self._encode_piece(piece)]).tobytes()

    def _encode_ordinary(self, text: str) -> bytes:
        if not self._words_end_at_space or any(pair in text for pair in self._spaced_out):
            # a space after white space belongs to a run that is split as a whole
            return b"".join(map(self._pieces_met.__getitem__, self._pieces.findall(text)))
        first, *rest = text.split(" ")
        return self._encode_part(first) + b"".join(map(self._after_space.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` (null: none) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        out, start = [], 0
        for found in self._special_pattern.finditer(text):
            if found.start() > start:
                out.append(self._encode_ordinary(text[start : found.start()]))
            out.append(self.special[found[0]].to_bytes(4, "little"))
            start = found.end()
        if start < len(text):
            out.append(self._encode_ordinary(text[start:]))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, special tokens included."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def text_encoding(spec: str, special_tokens: bool = True) -> tiktoken.Encoding:
    """A compiled encoder of whole texts made from the same kind of file.

    With ``special_tokens``, pass ``allowed_special="all"`` to have their strings encoded as such.
    """
    bpe = ForcedBoundaryBpe(spec)
    return tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens=bpe.special if special_tokens else {})


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids`` for every row: the token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  ``tokenizer_file`` is read once, by the caller.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PerWorker(ForcedBoundaryBpe, read_tokenizer(tokenizer_file)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value.get()
        for batch in batches:
            texts = batch.column(1)
            ids = [bpe.encode(texts[i].as_py()) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every text encoded and decoded again."""
    shared = docs.sparkSession.sparkContext.broadcast(PerWorker(ForcedBoundaryBpe, read_tokenizer(tokenizer_file)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value.get()
        for batch in batches:
            texts, counts, of_ids, of_text = batch.column(1), [], [], []
            for i in range(batch.num_rows):
                ids = bpe.encode(texts[i].as_py())
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file on the submitting machine (one to two megabytes)."""
    with open(path, encoding="utf-8") as file:
        return file.read()

"""Language identification by segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary.  A
word's likelihood in a language sums over all ways of cutting it into pieces (the
forward algorithm), a text's is the product over its words, and the score is
the share of the best language among all.  The piece probabilities are learned
by expectation maximisation from labelled documents: each round counts the
pieces that the current probabilities expect in the training words.

Words are runs of letters, lower-cased; runs of over 32 letters are scored in parts.

Defined cases: a text that is null or has no letter is ``und`` with score 0 and no fit; training
rows without text or language are not used; without training rows every text is
``und``; repeated rows get equal results.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.llm.tables import materialise

UNKNOWN = "und"
# Stands before a word in the vocabulary.
WORD_START = "▁"
# Runs of letters; longer ones are cut, which keeps their likelihood within a double.
_LETTERS = regex.compile(r"\p{L}{1,32}")
_TINY = 1e-9
# Words whose likelihoods a task remembers.
_KNOWN_WORDS = 300_000
# Parts into which a language's training texts are dealt to be ranked, one ranking after the other.
_PARTS = (61, 7, 1)


@dataclass
class LanguageModel:
    """``pieces[piece][k]``: probability of a piece in ``languages[k]``; None: only begins other pieces."""

    languages: list[str]
    pieces: dict[str, tuple[float, ...] | None]


def read_pieces(model_file: str) -> list[str]:
    """The text pieces of a sentencepiece model file that can occur in lower-case words."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return sorted({p for p in pieces if p == WORD_START or (rest := p.removeprefix(WORD_START)).isalpha() and rest == rest.lower()})


def with_beginnings(pieces: dict[str, tuple[float, ...]]) -> dict[str, tuple[float, ...] | None]:
    """``pieces`` and None for every beginning of one that isn't a piece itself."""
    return {p[:n]: None for p in pieces for n in range(1, len(p))} | pieces


def spans(word: str, pieces: dict) -> list[tuple[int, int, tuple[float, ...]]]:
    """(start, end, probabilities) of all pieces in ``word``; a lone character always counts as one."""
    out = []
    tiny = (_TINY,) * len(next(iter(v for v in pieces.values() if v), ()))
    for start in range(len(word)):
        for end in range(start + 1, len(word) + 1):
            found = pieces.get(word[start:end], False)
            if found:
                out.append((start, end, found))
            elif end == start + 1:
                out.append((start, end, tiny))
            if found is False:
                break
    return out


class WordScorer:
    """Log-likelihoods of many words at once: the forward algorithm over a trie of the pieces."""

    def __init__(self, languages: list[str], pieces: dict[str, tuple[float, ...] | None]):
        letters = sorted({c for p in pieces for c in p})
        self._letter = np.zeros(0x110000, dtype=np.int16 if len(letters) < 1 << 15 else np.int32)
        self._letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        node = {p: i for i, p in enumerate(sorted(pieces, key=len), start=2)} | {"": 1}  # 0: no such beginning
        self._next = np.zeros((len(node) + 1, len(letters) + 1), dtype=np.int32)
        self._odds = np.zeros((len(node) + 1, len(languages)))
        for piece, odds in pieces.items():
            self._next[node[piece[:-1]], self._letter[ord(piece[-1])]] = node[piece]
            if odds:
                self._odds[node[piece]] = odds

    def __call__(self, words: list[str]) -> np.ndarray:
        """One row for each of ``words`` (at least one character each), one column for each language."""
        text = self._letter[np.frombuffer("".join(words).encode("utf-32-le", "replace"), dtype="<u4")]
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        # reached[first + j]: likelihood of a word's first j characters
        ends = np.cumsum(lengths)
        first = ends - lengths + np.arange(len(words))
        reached = np.zeros((len(text) + len(words), self._odds.shape[1]))
        reached[first] = 1.0
        for start in range(lengths.max(initial=0)):
            alive = np.flatnonzero(lengths > start)
            before = reached[first[alive] + start]
            node = np.ones(len(alive), dtype=np.int64)
            length = 0
            while len(alive):
                node = self._next[node, text[ends[alive] - lengths[alive] + start + length]]
                length += 1
                odds = self._odds[node]
                # a lone character always counts as a piece
                reached[first[alive] + start + length] += before * (np.maximum(odds, _TINY) if length == 1 else odds)
                on = (node > 0) & (lengths[alive] > start + length)
                alive, before, node = alive[on], before[on], node[on]
        return np.log(reached[first + lengths])


def expected_pieces(word: str, language: int, pieces: dict) -> dict[str, float]:
    """How often each piece is expected in ``word``, over all its segmentations in one language."""
    found = [(s, e, odds[language]) for s, e, odds in spans(word, pieces)]
    forward, backward = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
    for s, e, p in found:
        forward[e] += forward[s] * p
    for s, e, p in reversed(found):
        backward[s] += p * backward[e]
    out: dict[str, float] = defaultdict(float)
    for s, e, p in found:
        out[word[s:e]] += forward[s] * p * backward[e] / forward[-1]
    return out


def _portions(texts: pa.Array, characters: int = 2_000_000) -> Iterator[list[str]]:
    """The ``texts`` in lists of about so many characters (null: empty)."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py() or "")
        size += len(portion[-1])
        if size >= characters:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def _words(text: str | None) -> list[str]:
    return [WORD_START + w for w in _LETTERS.findall((text or "").lower())]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted: dict[str, Counter] = defaultdict(Counter)
        for row in range(batch.num_rows):
            counted[batch.column(0)[row].as_py()].update(_words(batch.column(1)[row].as_py()))
        for lang, words in counted.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words)), pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                names=["lang", "word", "times"],
            )


def training_texts(docs: DataFrame, max_docs: int) -> DataFrame:
    """``lang, text``: at most ``max_docs`` different texts of each language, chosen by their hash."""
    # copies of a text take one place
    chosen = docs.where("lang is not null and text is not null").select("lang", F.xxhash64("text").alias("h")).distinct()
    # among many parts of a language's texts, then among what is left in few, then among all that is left
    for parts in _PARTS:
        order = Window.partitionBy("lang", F.pmod("h", F.lit(parts))).orderBy("h")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= max_docs).select("lang", "h")
    texts = docs.select("lang", "text", F.xxhash64("text").alias("h"))
    # max_docs rows of a language and a hash each; copies of a chosen text come along
    return texts.join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"]).select("lang", "text")


def fit_languages(docs: DataFrame, model_file: str, max_docs: int = 1000, rounds: int = 3) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``: at most ``max_docs`` different texts of each language."""
    vocabulary = read_pieces(model_file)
    words = materialise(
        training_texts(docs, max_docs).mapInArrow(_count_words, "lang string, word string, times long")
        .groupBy("lang", "word").agg(F.sum("times").alias("times")),
        "training-words",
    )
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    pieces = {p: (1 / len(vocabulary),) * len(languages) for p in vocabulary}
    for _ in range(rounds if languages else 0):
        shared = docs.sparkSession.sparkContext.broadcast((languages, with_beginnings(pieces)))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (names, known), sums = shared.value, defaultdict(float)
            index = {lang: k for k, lang in enumerate(names)}
            for batch in batches:
                for lang, word, times in zip(*(c.to_pylist() for c in batch.columns)):
                    for piece, count in expected_pieces(word, index[lang], known).items():
                        sums[index[lang], piece] += times * count
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in sums], pa.int32()), pa.array([p for _, p in sums], pa.string()), pa.array(sums.values(), pa.float64())],
                names=["k", "piece", "expected"],
            )

        counts = np.ones((len(vocabulary), len(languages))) * 0.01
        row = {p: i for i, p in enumerate(vocabulary)}
        # one row per language and vocabulary piece at most, and the odd character outside it
        summed = words.mapInArrow(expect, "k int, piece string, expected double").groupBy("k", "piece").agg(F.sum("expected").alias("n"))
        for k, piece, n in summed.collect():
            if piece in row:
                counts[row[piece], k] += n
        pieces = dict(zip(vocabulary, map(tuple, (counts / counts.sum(axis=0)).tolist())))
    return LanguageModel(languages, with_beginnings(pieces))


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, fit>``: the most likely language of ``text`` and its share, 0 to 1.

    ``fit`` is the text's log-likelihood in that language for each letter and word beginning: about
    -2 for ordinary text, far less for garbled letters and languages that were not learned.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.pieces))

    @F.arrow_udf("lang string, score double, fit double")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, pieces = shared.value
        score, known = WordScorer(languages, pieces), {}
        for batch in batches:
            names, scores, fits = [], [], []
            for texts in _portions(batch):
                words = [_LETTERS.findall(t.lower()) if languages else [] for t in texts]
                new = list(set().union(*words).difference(known))
                rows = score([WORD_START + w for w in new])
                values = known if len(known) < _KNOWN_WORDS else known.copy()
                values.update(zip(new, map(bytes, rows)))
                for own in words:
                    if not own:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        fits.append(None)
                        continue
                    total = np.frombuffer(b"".join(map(values.__getitem__, own)), dtype="<f8").reshape(-1, len(languages)).sum(axis=0)
                    best = int(total.argmax())
                    names.append(languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
                    fits.append(float(total[best]) / (sum(map(len, own)) + len(own)))
            columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.float64())]
            yield pa.StructArray.from_arrays(columns, names=["lang", "score", "fit"])

    return identified(text)

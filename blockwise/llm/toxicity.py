"""Toxicity scores from class-conditional Kneser-Ney language models.

Two character n-gram models spell out the words of toxic and of ordinary documents.
Each discounts its own counts and backs off to one Kneser-Ney model of both
classes together, so a rare expression counts only as far as one class has shown
it more than the other, and an expression that neither has shown counts nothing.
A text's score compares the two log-likelihoods per word, over the whole
text and over its most suspicious passage, through a logistic curve fitted on
labelled documents that the counts have not seen.

Defined cases: rows without text, or without words, score as ordinary as the curve
allows; label rows with a null label or id, or without a document, are not used;
when only one class is labelled every score is 0 or 1 accordingly, and 0 without
labels.  Repeated rows get equal scores.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from blockwise.llm.tables import materialise
from blockwise.llm.words import CACHE_WORDS

ORDER = 5
DISCOUNT = 0.75
# Words in a passage.
PASSAGE = 6
_START, _END = "\x02", "\x03"
_NGRAM = f"<U{ORDER}"
# Ratios sent to all tasks: 28 bytes each, 112 MB in all.
MAX_SHARED = 4_000_000
# N-grams looked up at once.
_BLOCK = 1 << 20
# Longer words are not remembered.
_LONGEST = 64


@dataclass
class NgramRatios:
    """Sorted n-grams and the log-likelihood ratio of each: 28 bytes per n-gram."""

    ngrams: np.ndarray
    ratios: np.ndarray

    def of_words(self, words: list[str]) -> np.ndarray:
        """The summed ratios of every word's n-grams; one that no class has shown counts nothing."""
        counts = np.fromiter((len(w) + 1 for w in words), dtype=np.int64, count=len(words))
        sums = np.zeros(len(words))
        if not len(self.ngrams) or not words:
            return sums
        letters = np.frombuffer("".join(map(_spelled, words)).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        windows = np.lib.stride_tricks.sliding_window_view(letters, ORDER)
        word = np.repeat(np.arange(len(words)), counts)
        for start in range(0, len(word), _BLOCK):
            own = word[start : start + _BLOCK]
            wanted = windows[np.arange(start, start + len(own)) + (ORDER - 1) * own].view(_NGRAM).ravel()
            at = np.minimum(np.searchsorted(self.ngrams, wanted), len(self.ngrams) - 1)
            np.add.at(sums, own, np.where(self.ngrams[at] == wanted, self.ratios[at], 0.0))
        return sums


@dataclass
class ToxicityModel:
    """Log-likelihood ratios by n-gram, shared with all tasks or as a table, and the score curve."""

    ratios: NgramRatios | DataFrame
    weights: tuple[float, float]
    intercept: float


def _spelled(word: str) -> str:
    return _START * (ORDER - 1) + word + _END


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, text) to this task's counts of (toxic, ngram)."""
    words: dict[int, Counter] = defaultdict(Counter)
    for batch in batches:
        for row in range(batch.num_rows):
            words[batch.column(0)[row].as_py()].update((batch.column(1)[row].as_py() or "").lower().split())
    for toxic, counted in words.items():
        grams: Counter = Counter()
        for word, times in counted.items():
            spelled = _spelled(word)
            for i in range(len(spelled) - ORDER + 1):
                grams[spelled[i : i + ORDER]] += times
        yield pa.RecordBatch.from_arrays(
            [pa.array([toxic] * len(grams), pa.int32()), pa.array(grams.keys(), pa.string()), pa.array(grams.values(), pa.int64())],
            names=["toxic", "ngram", "times"],
        )


def backoff_probabilities(ngrams: DataFrame, length: int) -> DataFrame:
    """``(ngram, backoff)`` for each distinct end, one shorter, of the distinct ``ngrams`` of ``length`` characters.

    ``backoff`` is the Kneser-Ney probability of its last character.  No group holds
    more rows than there are different characters.
    """
    ends = materialise(ngrams.groupBy(F.substring("ngram", 2, length - 1).alias("ngram")).agg(F.count("*").alias("continued")), "ends")
    history = Window.partitionBy(F.substring("ngram", 1, length - 2))
    if length == 2:
        lower = ends.withColumn("lower", 1 / F.count("*").over(history))
    else:
        shorter = backoff_probabilities(ends, length - 1).select(F.col("ngram").alias("end"), F.col("backoff").alias("lower"))
        lower = ends.join(shorter, F.substring("ngram", 2, length - 2) == F.col("end"))
    own = F.col("continued") - DISCOUNT + DISCOUNT * F.count("*").over(history) * F.col("lower")
    return lower.select("ngram", (own / F.sum("continued").over(history)).alias("backoff"))


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """``(ngram, ratio)``: log P(toxic) / P(ordinary) of an n-gram's last character.

    ``counts(ngram, toxic, ordinary)`` tells how often each class shows the distinct n-grams.
    """
    history = Window.partitionBy(F.substring("ngram", 1, ORDER - 1))
    lower = backoff_probabilities(counts, ORDER).withColumnRenamed("ngram", "end")
    both = counts.withColumn("both", F.col("toxic") + F.col("ordinary"))
    for kind in ("toxic", "ordinary", "both"):
        both = both.withColumn(f"{kind}_total", F.sum(kind).over(history))
        both = both.withColumn(f"{kind}_kinds", F.sum((F.col(kind) > 0).cast("long")).over(history))
    both = both.join(lower, F.substring("ngram", 2, ORDER - 1) == F.col("end"))

    def discounted(kind: str, backoff: Column) -> Column:
        own = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{kind}_kinds") * backoff
        return F.when(F.col(f"{kind}_total") > 0, own / F.col(f"{kind}_total")).otherwise(backoff)

    shared = both.withColumn("shared", discounted("both", F.col("backoff")))
    return shared.select("ngram", F.log(discounted("toxic", F.col("shared")) / discounted("ordinary", F.col("shared"))).alias("ratio"))


def passage_means(words: np.ndarray, length: int = PASSAGE) -> tuple[float, float]:
    """The mean of ``words`` and the largest mean of ``length`` neighbouring ones."""
    if not len(words):
        return 0.0, 0.0
    sums = np.concatenate([[0.0], np.cumsum(words)])
    length = min(length, len(words))
    return float(sums[-1] / len(words)), float((sums[length:] - sums[:-length]).max() / length)


def likelihoods(spark: SparkSession, text: Column, ratios: NgramRatios) -> Column:
    """``[whole, passage]``: per-word log-likelihood ratios of ``text`` and of its worst passage."""
    shared = spark.sparkContext.broadcast(ratios)

    @F.arrow_udf("array<double>")
    def compared(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ratios, known = shared.value, {}
        for texts in batches:
            means = []
            for text in texts:
                words = (text.as_py() or "").lower().split()
                distinct = set(words)
                values = {w: known[w] for w in distinct if w in known}
                new = [*distinct.difference(values)]
                values.update(zip(new, ratios.of_words(new).tolist()))
                if len(known) < CACHE_WORDS:
                    known.update((w, values[w]) for w in new if len(w) <= _LONGEST)
                means.append(passage_means(np.fromiter(map(values.__getitem__, words), dtype=np.float64, count=len(words))))
            yield pa.array(means, pa.list_(pa.float64()))

    return compared(text)


def _placed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) to (key, word, places): where in the text each of its words stands."""
    for batch in batches:
        for key, text in zip(*(c.to_pylist() for c in batch.columns)):
            places: dict[str, list[int]] = defaultdict(list)
            for place, word in enumerate((text or "").lower().split()):
                places[word].append(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(places), pa.int64()), pa.array(places.keys(), pa.string()), pa.array(places.values(), pa.list_(pa.int32()))],
                names=["key", "word", "places"],
            )


def _word_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, word) to (id, ngram)."""
    for batch in batches:
        for number, word in zip(*(c.to_pylist() for c in batch.columns)):
            spelled = _spelled(word)
            for start in range(0, len(word) + 1, _BLOCK):
                grams = [spelled[i : i + ORDER] for i in range(start, min(start + _BLOCK, len(word) + 1))]
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(grams), pa.int64()), pa.array(grams)], names=["id", "ngram"])


@F.arrow_udf(ArrayType(DoubleType()))
def _means_of_placed(texts: pa.Array) -> pa.Array:
    """Arrays of (places, value) to ``passage_means`` of the values in their places."""
    means = []
    for text in texts:
        places, values = text.values.field("places"), text.values.field("value").to_numpy()
        counts = places.value_lengths().to_numpy()
        words = np.empty(counts.sum())
        words[places.flatten().to_numpy()] = np.repeat(values, counts)
        means.append(passage_means(words))
    return pa.array(means, pa.list_(pa.float64()))


def joined_likelihoods(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``(row, means)`` as ``likelihoods`` gives them, for a table of ratios of any size.

    The ratios are joined to the n-grams of the distinct words, and the words' sums to the texts.
    """
    keyed = materialise(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "scored")
    placed = materialise(keyed.select("key", "row.text").mapInArrow(_placed_words, "key long, word string, places array<int>"), "placed-words")
    words = materialise(placed.select("word").distinct().select(F.monotonically_increasing_id().alias("id"), "word"), "words")
    sums = words.mapInArrow(_word_ngrams, "id long, ngram string").join(ratios, "ngram").groupBy("id").agg(F.sum("ratio").alias("value"))
    values = materialise(words.join(sums, "id", "left").select("word", F.coalesce("value", F.lit(0.0)).alias("value")), "word-values")
    texts = placed.join(values, "word").groupBy("key").agg(_means_of_placed(F.collect_list(F.struct("places", "value"))).alias("means"))
    return keyed.join(texts, "key", "left").select("row", F.coalesce("means", F.array(F.lit(0.0), F.lit(0.0))).alias("means"))


def compared(docs: DataFrame, ratios: NgramRatios | DataFrame) -> DataFrame:
    """``(row, means)``: each row of ``docs`` with the per-word log-likelihood ratios of its text and of its worst passage."""
    if isinstance(ratios, DataFrame):
        return joined_likelihoods(docs, ratios)
    return docs.select(F.struct("*").alias("row"), likelihoods(docs.sparkSession, F.col("text"), ratios).alias("means"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 8000, max_shared: int = MAX_SHARED) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)`` of ``docs``.

    Of each class at most ``max_docs`` labelled documents are used, chosen by a hash of
    their id.  All their n-grams count.  Up to ``max_shared`` ratios are sent to all
    tasks; more stay a table that is joined to the words.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [usable.where(F.col("toxic") == c).dropDuplicates(["doc_id"]).orderBy(*order).limit(max_docs) for c in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # at most 2 * max_docs rows are broadcast
    sample = materialise(texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "labelled")
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel(NgramRatios(np.empty(0, _NGRAM), np.empty(0)), (0.0, 0.0), 40.0 if 1 in totals else -40.0)
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(3)) == 0
    grams = sample.where(~unseen).select("toxic", "text").mapInArrow(_count_ngrams, "toxic int, ngram string, times long")
    counts = grams.groupBy("ngram").agg(
        *(F.sum(F.when(F.col("toxic") == c, F.col("times")).otherwise(0)).alias(name) for c, name in enumerate(("ordinary", "toxic")))
    )
    ratios = materialise(likelihood_ratios(materialise(counts, "ngram-counts")), "ngram-ratios")
    if ratios.count() <= max_shared:
        ratios = shared_ratios(ratios)
    # at most 2 * max_docs rows of three numbers
    labelled = compared(sample.where(unseen), ratios).select("row.toxic", "means").toPandas()
    if labelled["toxic"].nunique() < 2:  # too few labels to hold some back
        return ToxicityModel(ratios, (0.0, 4.0), -8.0)
    *weights, intercept = logistic_curve(np.array(labelled["means"].tolist()), labelled["toxic"].to_numpy())
    return ToxicityModel(ratios, tuple(weights), intercept)


def shared_ratios(ratios: DataFrame) -> NgramRatios:
    """The table of ratios as sorted arrays, for a table of checked size."""
    found = ratios.toArrow()
    ngrams = np.concatenate([np.empty(0, _NGRAM), *(np.array(c.to_pylist(), dtype=_NGRAM) for c in found["ngram"].chunks)])
    order = np.argsort(ngrams)
    return NgramRatios(ngrams[order], found["ratio"].to_numpy()[order])


def logistic_curve(points: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> list[float]:
    """Weights and intercept (last) of a lightly penalised logistic regression, by Newton steps."""
    x = np.column_stack([points, np.ones(len(points))])
    ridge = penalty * np.diag([1.0] * points.shape[1] + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge @ weights
        step = np.linalg.solve((x.T * np.maximum(p * (1 - p), 1e-6)) @ x + ridge, slope)
        weights += step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights.tolist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(row, score)``: every row of ``docs`` and 0 to 1, higher for texts more like toxic ones."""
    means = F.col("means")
    score = 1 / (1 + F.exp(-(model.intercept + model.weights[0] * means[0] + model.weights[1] * means[1])))
    return compared(docs, model.ratios).select("row", score.alias("score"))

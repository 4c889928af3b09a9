"""Toxicity scores: exact model values and held-out accuracy; texts and labels are made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockwise.llm.toxicity import (
    DISCOUNT, NgramRatios, fit_toxicity, joined_likelihoods, likelihood_ratios, likelihoods, logistic_curve, passage_means, score_toxicity,
)


def plain_ratio(ngram, toxic, ordinary):
    """The log-likelihood ratio of one n-gram, straight from the definition of the two models."""
    both = {g: toxic.get(g, 0) + ordinary.get(g, 0) for g in {*toxic, *ordinary}}

    def ends(length):
        return {g[-length:] for g in both}

    def lower(gram):
        if not gram:
            return 1 / len(ends(1))
        after = {g: len({e for e in ends(len(gram) + 1) if e[1:] == g}) for g in ends(len(gram)) if g[:-1] == gram[:-1]}
        return (after[gram] - DISCOUNT + DISCOUNT * len(after) * lower(gram[1:])) / sum(after.values())

    def probability(counts, backoff):
        after = {g: n for g, n in counts.items() if g[:-1] == ngram[:-1] and n}
        if not after:
            return backoff
        return (max(after.get(ngram, 0) - DISCOUNT, 0) + DISCOUNT * len(after) * backoff) / sum(after.values())

    shared = probability(both, lower(ngram[1:]))
    return math.log(probability(toxic, shared) / probability(ordinary, shared))


def ratios_of(spark, toxic, ordinary):
    rows = [(g, toxic.get(g, 0), ordinary.get(g, 0)) for g in {*toxic, *ordinary}]
    counts = spark.createDataFrame(rows, "ngram string, toxic long, ordinary long")
    return {r["ngram"]: r["ratio"] for r in likelihood_ratios(counts).collect()}


def test_ratios_equal_a_plain_calculation(spark):
    rng = random.Random(1)
    toxic, ordinary = ({"".join(rng.choices("abé😀", k=5)): rng.randrange(1, 9) for _ in range(n)} for n in (40, 150))
    got = ratios_of(spark, toxic, ordinary)
    assert got == pytest.approx({g: plain_ratio(g, toxic, ordinary) for g in {*toxic, *ordinary}})


def test_ratios_point_to_the_class_that_shows_an_ngram(spark):
    ratios = ratios_of(spark, {"aaaab": 9, "aaaac": 1}, {"aaaac": 9, "aaaad": 9})
    assert ratios["aaaab"] > 1 and ratios["aaaad"] < -1 and abs(sum(ratios_of(spark, {"aaaab": 5}, {"aaaab": 5}).values())) < 1e-12


def test_joined_ratios_give_the_same_likelihoods(spark):
    # the extra columns have the names that the join uses itself
    table = spark.createDataFrame([("\x02\x02\x02\x02a", 6.0), ("\x02\x02\x02\x02b", -5.0), ("\x02\x02ab\x03", 0.5)], "ngram string, ratio double")
    ratios = NgramRatios(*(np.array(c) for c in zip(*sorted(map(tuple, table.collect())))))
    texts = ["a b b b", "ab A\n\tb ab", "a b b b b b b b a a a a a a", "a b b b", "ß new", "", None, "b" * 5000, "ab " * 3000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "key long, text string, word string, value int")
    expected = {r[0]: r[1] for r in docs.select("key", likelihoods(spark, F.col("text"), ratios)).collect()}
    got = {r["key"]: r["means"] for r in joined_likelihoods(docs, table).select("row.*", "means").collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)
    assert joined_likelihoods(docs.limit(0), table).count() == 0


def test_words_sum_their_known_ngrams():
    ratios = NgramRatios(np.array(["\x02\x02\x02\x02a", "\x02\x02\x02ab", "\x02\x02ab\x03"]), np.array([1.0, 2.0, 4.0]))
    assert ratios.of_words(["ab", "b", "a", "abc"]).tolist() == [7.0, 0.0, 1.0, 3.0]


def test_repeated_words_count_each_time_and_in_their_place(spark):
    ratios = NgramRatios(np.array(["\x02\x02\x02\x02a", "\x02\x02\x02\x02b"]), np.array([6.0, -6.0]))
    texts = ["a b b b", "a b a a", "a b b b b b b b a a a a a a"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    got = [r[0] for r in frame.select(likelihoods(spark, F.col("text"), ratios)).collect()]
    assert got == [[-3.0, -3.0], [3.0, 3.0], [0.0, 6.0]]


def test_rare_expressions_count_among_very_many_ngrams(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # invented words; each toxic text has one of its own, in a script that sorts last
    insults = ["".join(chr(0x0E01 + (i * k) % 40) for k in (1, 3, 7, 11, 13)) for i in range(1, 31)]
    texts = [" ".join("".join(rng.choices(letters, k=8)) for _ in range(600)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts + insults)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(330)], "doc_id long, toxic int")
    ratios = fit_toxicity(docs, labels).ratios
    assert len(ratios.ngrams) > 500_000
    assert (ratios.of_words(insults) > 3).sum() >= 15


def test_passages():
    assert passage_means(np.array([])) == (0.0, 0.0)
    assert passage_means(np.array([1.0, 2.0, 9.0, 0.0]), 2) == (3.0, 5.5)
    assert passage_means(np.array([4.0, 2.0]), 5) == (3.0, 3.0)


def test_curve_separates():
    x = np.array([[0.0, 0], [1, 0], [5, 1], [6, 1]])
    *w, b = logistic_curve(x, np.array([0, 0, 1, 1]))
    assert ((x @ w + b > 0) == [False, False, True, True]).all()


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choice("aeioutnrsl") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    rows = []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(rng.choice([10, 60, 300]))]
        toxic = int(i % 6 == 0)
        for _ in range(4 * toxic):  # invented insults with changing endings
            words.insert(rng.randrange(len(words)), rng.choice(["gromwick", "plozz", "vukker"]) + rng.choice(["", "s", "ed", "o"]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(2000, None), (2001, ""), (2002, "plozz " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:700]] + [(None, 1), (5, None), (99999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).select("row.doc_id", "score").collect()}
    right = sum((score[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[700:])
    assert right >= 190 and all(0 <= s <= 1 for s in score.values())
    assert score[2000] == score[2001] < 0.3
    # a table too large to be sent to all tasks changes nothing
    joined = score_toxicity(docs, fit_toxicity(docs, labels, max_shared=0)).select("row.doc_id", "score").collect()
    assert {r.doc_id: r.score for r in joined} == pytest.approx(score, abs=1e-6)


@pytest.mark.parametrize("labels, expected", [([], 0), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_one_class_or_none(spark, labels, expected):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert score_toxicity(docs, model).first()["score"] == pytest.approx(expected)

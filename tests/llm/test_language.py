"""Language identification against enumerated segmentations; all texts are made up for the test."""

import os
import random
from math import prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockwise.llm.language import LanguageModel, WordScorer, expected_pieces, fit_languages, language_of, training_texts, with_beginnings

PIECES = {"▁": (0.1, 0.2), "▁a": (0.2, 0.1), "a": (0.1, 0.1), "b": (0.2, 0.1), "ab": (0.1, 0.3), "abb": (0.3, 0.2)}


def segmentations(word):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in PIECES or n == 1:
            yield from ([word[:n], *rest] for rest in segmentations(word[n:]))


def likelihood(pieces, k):
    return prod(PIECES.get(p, (1e-9, 1e-9))[k] for p in pieces)


def test_sums_over_all_segmentations():
    words = ["▁" + w for w in ("", "a", "ab", "abba", "xab", "aabbabbab", "é")]
    got = WordScorer(["x", "y"], with_beginnings(PIECES))(words)
    want = [[sum(likelihood(s, k) for s in segmentations(w)) for k in (0, 1)] for w in words]
    assert np.allclose(got, np.log(want))


def test_expected_counts():
    total = sum(likelihood(s, 1) for s in segmentations("▁abba"))
    got = expected_pieces("▁abba", 1, with_beginnings(PIECES))
    for piece in PIECES:
        want = sum(likelihood(s, 1) * s.count(piece) for s in segmentations("▁abba")) / total
        assert got.get(piece, 0) == pytest.approx(want)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    syllables = {"p": ["ka", "lo", "mi", "nu"], "q": ["sch", "ung", "eit", "ber"], "r": ["ción", "ado", "ñ", "ll"]}

    def text(lang, n):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))

    rows = [(i, text(lang, rng.choice([5, 30])), lang) for i, lang in enumerate("pqr" * 60)]
    train = spark.createDataFrame([*rows[:120], (900, None, "p"), (901, "words", None)], "doc_id long, text string, lang string")
    model = fit_languages(train, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), rounds=2)
    assert model.languages == ["p", "q", "r"]
    odd = [(1000, None, None), (1001, "", None), (1002, "12 ... !?", None), (1003, text("q", 20_000), None), (1004, "ber" * 40_000, None)]
    frame = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang string")
    out = {r.doc_id: r.found for r in frame.select("doc_id", language_of(spark, F.col("text"), model).alias("found")).collect()}
    assert sum(out[i].lang == lang for i, _, lang in rows[120:]) >= 58
    assert [out[i].lang for i in range(1000, 1005)] == ["und", "und", "und", "q", "q"]
    assert all(0 <= f.score <= 1 for f in out.values())


def test_copies_take_one_training_place(spark):
    rows = [("p", f"text {i}") for i in range(6)] * 40 + [("q", "text 0")] * 40
    chosen = training_texts(spark.createDataFrame(rows, "lang string, text string"), 4).collect()
    assert sorted(r.lang for r in chosen) == ["p"] * 4 + ["q"] and len(set(chosen)) == 5


def test_unlearned_letters_fit_badly(spark):
    # made-up syllables of one language, and letters that never occur in it
    rng = random.Random(3)
    own = [" ".join(rng.choice(["lo", "mi", "nu", "lomi", "minu"]) for _ in range(50)) for _ in range(40)]
    model = fit_languages(spark.createDataFrame([(t, "p") for t in own[:30]], "text string, lang string"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = own[30:] + ["xqz wvk hgf " * 20, "", None]
    got = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", language_of(spark, F.col("text"), model).alias("f"))
    fits = [r.f.fit for r in got.orderBy("n").collect()]
    assert min(fits[:10]) > -2 > -6 > fits[10] and fits[11:] == [None, None]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = fit_languages(empty, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert model == LanguageModel([], model.pieces)
    got = spark.createDataFrame([("some words",)], "text string").select(language_of(spark, F.col("text"), model).alias("f")).first()
    assert (got.f.lang, got.f.score) == ("und", 0.0)

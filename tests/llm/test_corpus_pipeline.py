"""Stages of the corpus pipeline on odd rows; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(1, None, None, None, None), (2, "", "en", "s", 0), (None, "some words of text", "en", "s", 18), (4, "some words of text", None, "s", 18), (4, "some words of text", None, "s", 18)]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """A data folder whose labels fit the odd rows."""
    spark.createDataFrame([(2, 0), (4, 0), (None, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/pipeline/labels.parquet")
    spark.createDataFrame(ODD, SCHEMA).write.parquet(f"{scratch}/pipeline/documents.parquet")
    return f"{scratch}/pipeline"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, folder, name, stage):
    for rows in (ODD, []):
        docs = spark.createDataFrame(rows, SCHEMA)
        out = stage(spark, docs, folder)
        found = out.collect()
        assert (out.columns == docs.columns) == (name != "packing")
        assert bool(found) == bool(rows)


def test_all_stages_in_order(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    # of three equal texts with letters one is left, with the smallest id
    assert {r["doc_id"] for r in pieces} == {4}


def test_garbled_and_unlearned_texts_go(spark):
    rng = random.Random(2)
    words = "the people of this town went to see the river because it was a warm day and they had time".split()
    clean = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(60)]
    garbled = ["".join(rng.choice("qwxzkjvb ") for _ in range(200)), "Az ember minden nap reggel korán kel, és elmegy dolgozni a városba"]
    docs = spark.createDataFrame([(i, t, "en" if i < 50 else None) for i, t in enumerate(clean + garbled)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(60))


def test_toxic_texts_go(spark, scratch):
    # invented insults mark the toxic class
    rng = random.Random(4)
    plain = "garden river window letter music table summer bridge".split()
    texts = [" ".join(rng.choice(plain) for _ in range(20)) + (" blorgface snarkwit blorgface" if i % 3 == 0 else "") for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/toxic/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/toxic").collect()}
    assert kept == {i for i in range(240) if i % 3}


def test_shared_lines_go_and_lengths_follow(spark):
    line = "this line is in every one of the documents"
    docs = spark.createDataFrame([(i, f"own {i}\n{line}", 50) for i in range(4)], "doc_id long, text string, n_chars long")
    out = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert out == {i: (f"own {i}", 5) if i < 3 else (f"own 3\n{line}", 6 + len(line)) for i in range(4)}


def test_one_row_of_each_group_is_kept(spark):
    same, other, third = ("one two three four five", "six seven eight nine ten", "red green blue white black")
    rows = [(7, same), (3, same), (3, same), (None, same), (None, other), (None, other), (None, third), (9, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, same), (None, other), (None, third), (9, "a b c d e f")], key=str)

"""Shuffled shards against their laws; all rows are made up for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from blockwise.llm.sharding import RowShuffle, number_rows, shuffle_into_shards, write_shards

ORDER = ["doc_id", "xxhash64(text)"]


def shards_of(frame, shards=4, seed=0):
    return [(r["row"]["doc_id"], r["row"]["text"], r["number"], r["shard"], r["slot"]) for r in shuffle_into_shards(frame, ORDER, shards, seed).collect()]


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 7, 12, 17, 26, 97, 1000])
def test_every_place_is_taken_once(spark, rows):
    places = spark.range(rows).select(RowShuffle(spark, rows, seed=3).place(F.col("id")).alias("p")).collect()
    assert sorted(r["p"] for r in places) == list(range(rows))


def test_neighbouring_rows_are_scattered(spark):
    placed = spark.range(5000).select(RowShuffle(spark, 5000).place(F.col("id")).alias("p")).toPandas()["p"]
    assert abs(placed.corr(placed.shift(1))) < 0.05 and abs(placed.corr(placed.index.to_series())) < 0.05


def test_large_numbers_stay_in_range(spark):
    rows = 10**13 + 7
    places = spark.range(rows - 1000, rows).select(RowShuffle(spark, rows).place(F.col("id")).alias("p")).toPandas()["p"]
    assert places.between(0, rows - 1).all() and places.is_unique


def test_shuffle_depends_on_rows_and_seed_alone(spark):
    rows = [(i, f"text {i}") for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    first = sorted(shards_of(frame.repartition(7)))
    assert first == sorted(shards_of(frame.orderBy(F.desc("doc_id")).coalesce(2)))
    assert first != sorted(shards_of(frame, seed=1))


def test_odd_rows_fill_shards_evenly(spark):
    rows = [(None, None)] * 40 + [(5, "same")] * 40 + [(5, "x" * 300_000), (6, ""), (7, None)]
    got = shards_of(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), shards=7)
    assert Counter((d, t) for d, t, *_ in got) == Counter(rows)
    assert sorted(n for _, _, n, _, _ in got) == list(range(len(rows)))
    slots = {s: sorted(slot for *_, shard, slot in got if shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_numbers_follow_the_keys(spark):
    frame = spark.createDataFrame([(i * 37 % 101, "t") for i in range(101)], "doc_id long, text string").repartition(6)
    assert all(r["row"]["doc_id"] == r["number"] for r in number_rows(frame, ORDER).collect())


def test_empty_table_and_clashing_names(spark):
    schema = "doc_id long, text string, shard string, slot string, number int, row int, place int"
    assert shards_of(spark.createDataFrame([], schema)) == []
    out = shuffle_into_shards(spark.createDataFrame([(1, "a", "s", "t", 8, 9, 10)], schema), ORDER, 3).first()
    assert tuple(out["row"]) == (1, "a", "s", "t", 8, 9, 10) and (out["shard"], out["slot"]) == (0, 0)


def test_written_shards_keep_slot_order(spark, tmp_out):
    frame = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string")
    sharded = shuffle_into_shards(frame, ORDER, 3)
    write_shards(sharded, f"{tmp_out}/shards")
    expected = {(r["shard"], r["slot"]): r["row"]["doc_id"] for r in sharded.collect()}
    for shard in range(3):
        read = spark.read.parquet(f"{tmp_out}/shards/shard={shard}").collect()
        assert {r["slot"]: r["row"]["doc_id"] for r in read} == {slot: d for (s, slot), d in expected.items() if s == shard}

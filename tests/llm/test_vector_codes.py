"""Vector codes against plain k-means on whole numbers; all vectors are made up for the test."""

import math

import numpy as np
import pytest

from blockwise.llm.vector_codes import compress, reassigned, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """(codes, errors by id, codebooks) by comparing every part with every entry, in Python integers."""
    kept = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for i in cut:
                members.setdefault(nearest(cut[i][p], book)[1], []).append(cut[i][p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    return {i: bytes(k for _, k in f) for i, f in found.items()}, {i: sum(d for d, _ in f) for i, f in found.items()}, books


@pytest.mark.parametrize("entries, rows", [(16, 300), (256, 60)])
def test_equals_plain_version(spark, entries, rows):
    rng = np.random.default_rng(entries)
    centres = rng.normal(size=(6, 8))
    data = [(int(i), (centres[rng.integers(6)] + 0.2 * rng.normal(size=8)).astype(np.float32).tolist()) for i in rng.permutation(rows)]
    data += [(rows + i, data[0][1]) for i in range(40)] + [(rows + 50, [0.0] * 8), (rows + 51, [0.0] * 8)]
    frame = spark.createDataFrame([(i, v, i % 3) for i, v in data], SCHEMA).repartition(5)
    coded = compress(frame, entries=entries)
    codes, errors, books = plain_codes(data, entries=entries)
    got = {r["row"]["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.rows.collect()}
    assert coded.codebooks.tolist() == books
    assert got == {i: (codes[i], errors[i]) for i in codes}


def test_ties_go_to_the_first_entry_from_any_ball():
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-3, 4, (500, 2)).astype(float), rng.integers(-3, 4, (20, 2)).astype(float)
    distances = squared_distances(parts, entries)
    for start in range(0, 20, 3):
        codes, error = reassigned(parts, entries, np.full(500, start))
        assert (codes == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_odd_rows_take_no_part(spark):
    good = [0.5, -0.25, 1.0, 0.0]
    rows = [(1, good, 1), (2, None, 1), (3, [None, 1.0, 1.0, 1.0], 1), (4, [float("nan")] + good[1:], 1), (5, [float("inf")] + good[1:], None)]
    rows += [(6, good[:2], 1), (7, [], 1), (8, [5000.0] + good[1:], 1), (1, good, 1), (None, good, 2)]
    out = compress(spark.createDataFrame(rows, SCHEMA)).rows.collect()
    assert sorted(str(r["row"]["vec_id"]) for r in out) == ["1", "1", "None"]
    assert {(bytes(r["code"]), r["error"]) for r in out} == {(bytes(4), 0)}


def test_empty_table_and_clashing_names(spark):
    assert compress(spark.createDataFrame([], SCHEMA)).rows.collect() == []
    clash = "vec_id long, embedding array<double>, code string, error string, vector int"
    out = compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0, 5.0], "c", "e", 3)], clash))
    assert tuple(out.rows.first()["row"]) == (1, "c", "e", 3) and out.codebooks.tolist()[2] == [[5120, 0]]

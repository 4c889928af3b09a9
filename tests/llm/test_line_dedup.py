"""Shared-line removal against a plain Python version; all texts are made up for the test."""

import random
from collections import defaultdict

from blockwise.llm.line_dedup import drop_shared_lines

BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    def key(line):
        return line.strip(BLANKS).translate(LOWER)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def run(spark, rows, schema="doc_id long, text string"):
    out = drop_shared_lines(spark.createDataFrame(rows, schema)).collect()
    return {r["row"]["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in out}


def test_matches_plain_version(spark):
    rng = random.Random(5)
    pool = ["Terms of use apply to all", "  terms OF use apply to all\t", "é" * 20, "é" * 19 + "É", "x" * 19, "", " ", "under the LÎNE of twenty+"]
    pool += [f"line number {i} of the shared pool" for i in range(12)]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "\n".join(pool) * 200), (104, pool[0]), (-5, "trailing\n" + pool[0] + "\n")]
    assert run(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert run(spark, []) == {}


def test_extra_columns_with_clashing_names_stay(spark):
    line = "this line is in all four documents"
    rows = [(i, line, 7, "h", None) for i in range(4)]
    out = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, positions int, h1 string, n_lines int"))
    got = {r["row"]["doc_id"]: r for r in out.collect()}
    assert [got[i]["text"] for i in range(4)] == ["", "", "", line]
    assert all(r["row"]["positions"] == 7 and r["row"]["h1"] == "h" for r in got.values())


def test_rows_without_id_count_but_stay(spark):
    line = "this line is in all four documents"
    rows = [(None, line), (None, line), (1, line), (2, line)]
    out = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["row"]["doc_id"] or 0, r["text"]) for r in out) == [(0, line), (0, line), (1, ""), (2, line)]

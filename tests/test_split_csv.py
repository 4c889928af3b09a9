"""Multi-line CSV read in blocks; the records are made up for the test."""

from __future__ import annotations

import random
import tempfile

import pytest

from blockwise.runtime import written_once
from blockwise.sources import csv_scan_multiline, csv_sink, read_listings, split_csv
from blockwise.sources.split_csv import csv_pieces, csv_records, csv_scan_split
from oracle_compare import diff_rows
from plan_text import plan_text


@pytest.fixture()
def small_blocks(spark):
    """Files are cut into blocks of about 200 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def text_of(rng):
    parts = ["a", 'say ""x""', "\n", ",", " ", "é", "\n\n", '""', "long " * 60]
    return "".join(rng.choice(parts) for _ in range(rng.randrange(6)))


@pytest.mark.parametrize("seed", range(4))
def test_equals_reader_of_whole_files(spark, scratch, small_blocks, seed):
    # a path without brackets, which Spark would take for a pattern
    tmp_out = tempfile.mkdtemp(dir=scratch)
    rng = random.Random(seed)
    lines = ["id,words,n"]
    for i in range(80):
        word = text_of(rng)
        lines.append(f'{i},"{word}",{rng.choice(["", "7"])}' if rng.random() < 0.7 else f"{i},plain,")
    for name in ("one", "two"):
        with open(f"{tmp_out}/{name}.csv", "w", newline="") as file:
            file.write("\n".join(lines) + "\n" * (seed % 2))
    schema = "id int, words string, n int"
    got = csv_scan_split(spark, tmp_out, schema)
    assert spark.read.text(tmp_out).rdd.getNumPartitions() > 4
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in csv_scan_multiline(spark, tmp_out, schema).collect()]) == []


def test_record_longer_than_a_block(spark, tmp_out, small_blocks):
    word = "\n".join(f'line {i} ""quoted""' for i in range(200))
    with open(f"{tmp_out}/x.csv", "w", newline="") as file:
        file.write(f'a,b\r\n1,"{word}"\r\n2,z\r\n')
    rows = csv_scan_split(spark, tmp_out, "a int, b string").collect()
    assert sorted(map(tuple, rows)) == [(1, word.replace('""', '"')), (2, "z")]


def test_only_a_header_or_nothing(spark, tmp_out):
    open(f"{tmp_out}/empty.csv", "w").close()
    with open(f"{tmp_out}/header.csv", "w") as file:
        file.write("a,b\n")
    assert csv_scan_split(spark, tmp_out, "a int, b string").collect() == []


def test_listings_in_one_file_come_back(spark, sf001, tmp_out):
    raw = read_listings(spark, sf001)
    csv_sink(raw, f"{tmp_out}/listings", single_file=True)
    back = csv_scan_split(spark, f"{tmp_out}/listings", raw.schema)
    assert diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in raw.collect()]) == []
    records = csv_records(spark, f"{tmp_out}/listings")
    assert records.count() == raw.count() + 1


def test_few_records_leave_their_task(spark, tmp_out):
    with open(f"{tmp_out}/x.csv", "w", newline="") as file:
        file.write("".join(f'{i},"first\n""second""\n\nlast"\n' for i in range(30_000)))
    pieces = csv_pieces(spark, tmp_out)
    assert pieces.where("whole").count() > 29_900
    assert pieces.where("NOT whole").count() < 100
    rows = csv_scan_split(spark, tmp_out, "a int, b string", header=False)
    assert rows.where("b = 'first\\n\"second\"\\n\\nlast'").distinct().count() == rows.count() == 30_000


@pytest.mark.parametrize("word, copies", [("plain", ["csv-lines"]), ("two\nlines", ["csv-lines", "csv-records"])])
def test_lines_are_rewritten_only_to_join_them(spark, scratch, small_blocks, monkeypatch, word, copies):
    written = []
    monkeypatch.setattr(split_csv, "written_once", lambda df, name: written.append(name) or written_once(df, name))
    tmp_out = tempfile.mkdtemp(dir=scratch)
    for name, last in (("one", "plain"), ("two", word)):
        with open(f"{tmp_out}/{name}.csv", "w", newline="") as file:
            file.write("id,words,n\n" + '7,"a ""b"", c",1\n,"",\n\n7,é,\r\n' * 40 + f'8,"{last}",2')
    rows = csv_scan_split(spark, tmp_out, "id int, words string, n int").collect()
    expected = ([(7, 'a "b", c', 1), (None, None, None), (7, "é", None)] * 40) * 2 + [(8, "plain", 2), (8, word, 2)]
    assert diff_rows([tuple(r) for r in rows], expected) == []
    assert written == copies


def test_line_ends_are_dropped_once(spark, tmp_out):
    # Latin-1 bytes, which are no valid text, before and after a line end
    with open(f"{tmp_out}/x.csv", "wb") as file:
        file.write(b'a,b\r\n1,x\r\n\r\n\n2,"y\r"\r\n3,"z\r\nz"\r\n4,caf\xe9\r\n5,\xe9t\xe9\n6,"\r\r"\n ,\r')
    rows = csv_scan_split(spark, tmp_out, "a int, b string")
    bad = "\ufffd"
    expected = [(1, "x"), (2, "y\r"), (3, "z\r\nz"), (4, f"caf{bad}"), (5, f"{bad}t{bad}"), (6, "\r\r"), (None, None)]
    assert diff_rows([tuple(r) for r in rows.collect()], expected) == []
    assert not [line for line in plan_text(rows, "simple").splitlines() if "Filter" in line and "regexp" in line]

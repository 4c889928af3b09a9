"""CSV round trips, multi-line records and schema reports."""

from __future__ import annotations

from blockwise.sources import (
    csv_scan_headerless,
    csv_scan_multiline,
    csv_sink,
    read_csv_output,
    schema_report,
    summary_export,
)
from blockwise.sources.tables import read_listings
from oracle_compare import diff_rows


def test_listing_text_survives_a_multiline_csv_round_trip(spark, sf001, tmp_out):
    raw = read_listings(spark, sf001).select("id", "scrape_id", "name", "description", "price", "latitude")
    csv_sink(raw, f"{tmp_out}/t")
    back = csv_scan_multiline(spark, f"{tmp_out}/t", schema=raw.schema, partitions=4)
    assert diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in raw.collect()]) == []
    newline_rows = raw.filter("description like '%\n%'").count()
    assert newline_rows > 0


def test_spaces_and_empty_strings_are_kept(spark, tmp_out):
    df = spark.createDataFrame([(" lead", "trail ", ""), (None, "x", None)], "a string, b string, c string")
    csv_sink(df, f"{tmp_out}/t", single_file=True)
    back = read_csv_output(spark, f"{tmp_out}/t", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_headerless_and_inferred(spark, tmp_out):
    df = spark.createDataFrame([(1, 2.5), (2, 3.5)], "a int, b double")
    csv_sink(df, f"{tmp_out}/t", single_file=True, header=False)
    back = csv_scan_headerless(spark, f"{tmp_out}/t", ["first", "second"])
    assert back.columns == ["first", "second"]
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2.5), (2, 3.5)]


def test_summary_export_sorts(spark, tmp_out):
    df = spark.createDataFrame([(3, 1.0), (1, 2.0), (2, 3.0)], "k int, v double")
    paths = summary_export({"t": df}, tmp_out)
    back = read_csv_output(spark, paths["t"], df.schema)
    assert [r[0] for r in back.collect()] == [1, 2, 3]


def test_schema_report(spark, sf001):
    rep = schema_report(read_listings(spark, sf001)).collect()
    assert rep[0]["position"] == 1 and rep[0]["name"] == "id" and rep[0]["type"] == "bigint"
    assert {r["type"] for r in rep} <= {"string", "int", "bigint", "double"}

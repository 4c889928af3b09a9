"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plan_text import plan_text

from blockwise.functions import (
    bucket_fraction,
    bucket_fraction_exact,
    bucket_int,
    decode_flag,
    flag_columns_match,
    flag_equals,
    flag_in_set,
    make_point,
    parse_currency,
    round_half_even,
    strict_date,
    strip_word,
    year_month,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_price_buckets_default(spark):
    df = one_col(spark, ["$9.99", "$10.00", "$999.00", "-$15.00", "$1,250.00", "free", None], "string")
    out = [r[0] for r in df.select(bucket_int(parse_currency("v"), 10)).collect()]
    assert out == [0, 10, 990, -10, None, None, None]


def test_price_buckets_with_thousands(spark):
    df = one_col(spark, ["$1,250.00", "$85.50"], "string")
    out = [r[0] for r in df.select(bucket_int(parse_currency("v", thousands=True), 10)).collect()]
    assert out == [1250, 80]


def test_price_bucket_overflow_is_null(spark):
    df = one_col(spark, ["$99999999999.00"], "string")
    assert df.select(bucket_int(parse_currency("v"), 10)).collect()[0][0] is None


def test_rating_buckets_double_and_exact(spark):
    df = one_col(spark, [4.8, 4.85, 4.87, 5.0, 0.0, None], "double")
    dbl = [r[0] for r in df.select(bucket_fraction("v", 0.05, 2)).collect()]
    exact = [r[0] for r in df.select(bucket_fraction_exact("v", "0.05", 2)).collect()]
    assert dbl == [4.75, 4.8, 4.85, 5.0, 0.0, None]
    assert exact == [4.8, 4.85, 4.85, 5.0, 0.0, None]


def test_strict_dates(spark):
    df = one_col(spark, ["01/01/2017", "12/31/2016", "02/30/2020", "3/4/2020", "2020-03-04", "n/a", "01/15/1019", None], "string")
    out = [r[0] for r in df.select(strict_date("v").cast("string")).collect()]
    assert out == ["2017-01-01", "2016-12-31", None, None, None, None, "1019-01-15", None]
    ym = [r[0] for r in df.select(year_month(strict_date("v"))).collect()]
    assert ym[:2] == ["2017-01", "2016-12"]


def test_flags(spark):
    df = one_col(spark, ["t", "T", "f", None], "string")
    assert [r[0] for r in df.select(flag_equals("v", "t")).collect()] == [1, 0, 0, 0]
    felony = one_col(spark, ["FELONY", "Felony", "FELONY ", None], "string")
    assert [r[0] for r in felony.select(flag_in_set("v")).collect()] == [1, 0, 0, 0]


def test_columns_match_ignores_case_only(spark):
    df = spark.createDataFrame(
        [("Oak", "OAK"), (None, None), ("Oak ", "oak"), ("Elm", "Oak")], "a string, b string"
    )
    assert [r[0] for r in df.select(flag_columns_match("a", "b")).collect()] == [1, 0, 0, 0]


def test_strip_word_keeps_longer_words(spark):
    df = one_col(spark, ["and Long Island", "Highland", "Sand Point and", "AND"], "string")
    out = [r[0] for r in df.select(strip_word("v")).collect()]
    assert out == [" Long Island", "Highland", "Sand Point ", "AND"]


def test_round_half_even_like_numpy(spark):
    df = one_col(spark, [0.125, 2.675, 1.005, 1.015, None], "double")
    out = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert out == [0.12, 2.68, 1.0, 1.01, None]


def test_decode_flag(spark):
    df = one_col(spark, [0, 1, 2, None], "int")
    assert [r[0] for r in df.select(decode_flag("v")).collect()] == ["false", "true", "2", None]


def test_make_point_is_longitude_first(spark):
    df = spark.createDataFrame([(40.7, -73.9)], "lat double, lon double")
    p = df.select(make_point("lon", "lat").alias("p")).collect()[0]["p"]
    assert (p["x"], p["y"]) == (-73.9, 40.7)


@pytest.mark.parametrize("value", ["$0.00", "$0.50"])
def test_zero_is_a_bucket(spark, value):
    df = one_col(spark, [value], "string")
    assert df.select(bucket_int(parse_currency("v"), 10)).collect()[0][0] == 0


def test_no_python_evaluation_in_plans(spark):
    df = one_col(spark, ["$9.99"], "string").select(
        bucket_int(parse_currency(F.col("v")), 10), strict_date(F.col("v"))
    )
    assert "EvalPython" not in plan_text(df)


def test_prices_that_are_not_decimal_numbers_and_nan_ratings_give_null(spark):
    from pyspark.sql import functions as F

    from blockwise.functions.scalars import bucket_fraction, parse_currency

    texts = ["$85.00", " 7 ", "$85d", "0x1p3", "NaN", "1e2", ".5", "$"]
    got = spark.createDataFrame([(t,) for t in texts], "p string").select(parse_currency("p")).collect()
    assert [r[0] for r in got] == [85.0, 7.0, None, None, None, 100.0, 0.5, None]
    assert spark.range(1).select(bucket_fraction(F.lit(float("nan")))).first()[0] is None

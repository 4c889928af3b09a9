"""A hot key holding a third of the rows gives the same answers, and the
plans combine it before any keyed shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from blockwise.operators.upsert import latest_per_key
from blockwise.plans import study
from blockwise.plans.latest import complaint_rank
from plan_text import plan_text


def test_hot_precinct_counts(spark):
    # Made-up rows: one label holds a third of all rows.
    rows = [("Oak and Elm", 1)] * 300 + [(f"Name {i}", i % 2) for i in range(600)]
    clean = spark.createDataFrame(rows, "neighborhood_label string, binary_col int").repartition(7)
    counts = {r[0]: (r[1], r[2]) for r in study.neighbourhood_crime_counts(clean).collect()}
    assert counts["oak"] == (0, 300) and counts["elm"] == (0, 300)
    assert sum(v[0] + v[1] for k, v in counts.items() if k.startswith("name")) == 600
    plan = plan_text(study.neighbourhood_crime_counts(clean))
    # partial aggregation sits below the first shuffle on the label
    first_exchange = plan.rindex("Exchange")
    assert "HashAggregate" in plan[first_exchange:]


def test_hot_group_of_copies_in_latest_rows(spark):
    copies = [(7, "01/02/2020", "FELONY")] * 400
    others = [(i, "03/04/2021", "VIOLATION") for i in range(800)]
    revised = [(7, "05/06/2022", "MISDEMEANOR")] * 3
    df = spark.createDataFrame(copies + others + revised, "cmplnt_num bigint, rpt_dt string, law_cat_cd string")
    got = latest_per_key(df.repartition(9), "cmplnt_num", complaint_rank())
    assert got.count() == 800
    assert [tuple(r) for r in got.filter(F.col("cmplnt_num") == 7).collect()] == [(7, "05/06/2022", "MISDEMEANOR")]
    plan = plan_text(got)
    assert "partial_max" in plan

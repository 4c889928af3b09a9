"""Summaries: one grouping-sets pass equals fourteen separate group-bys."""

from __future__ import annotations

import pytest

from blockwise.plans import jobs, summaries
from oracle_compare import diff_rows


@pytest.fixture(scope="module")
def joined(spark, sf001):
    return jobs.joined_table(spark, sf001).cache()


@pytest.mark.parametrize("name", sorted(summaries.SUMMARIES))
def test_grouping_sets_equal_group_by(joined, name):
    sets = summaries.all_summaries(joined)
    one = [tuple(r) for r in summaries.summary_from_sets(sets, name).collect()]
    alone = [tuple(r) for r in summaries.summary(joined, name).collect()]
    assert diff_rows(one, alone) == []
    keys = [r[0] for r in alone]
    assert keys == sorted(keys)


def test_export_writes_fourteen_sorted_files(spark, sf001):
    import glob
    import os

    jobs.export_summaries(spark, sf001)
    out = jobs.export_summaries(spark, sf001)
    counts = {r["summary"]: r["row_count"] for r in out.collect()}
    assert set(counts) == set(summaries.SUMMARIES)
    folder = jobs.out_path(spark, sf001, "summaries")

    for name, n in counts.items():
        files = glob.glob(os.path.join(folder.removeprefix("file:"), name, "part-*.csv"))
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        assert lines[0].split(",")[0] == summaries.SUMMARIES[name].key
        assert len(lines) - 1 == n
        keys = [float(x.split(",")[0]) for x in lines[1:]]
        assert keys == sorted(keys)


def test_total_crimes_skips_null_counts_but_counts_rows(spark):
    df = spark.createDataFrame([(1, 1, 2), (1, None, 4)], "price_range int, felony_crimes bigint, non_felony_crimes bigint")
    assert summaries.summary(df, "crimes_by_price").collect()[0][1] == 3.5

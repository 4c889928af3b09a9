"""The registered stream jobs give the batch result and can run again."""

from __future__ import annotations

from blockwise.plans import jobs
from oracle_compare import diff_rows


def test_stream_jobs_rerun(spark, sf0001):
    for stream, batch in (
        (jobs.stream_clean_complaints, jobs._clean_complaints_df),
        (jobs.stream_neighbourhood_crime_counts, jobs.neighbourhood_crime_counts),
    ):
        expected = [tuple(r) for r in batch(spark, sf0001).collect()]
        first = [tuple(r) for r in stream(spark, sf0001).collect()]
        again = [tuple(r) for r in stream(spark, sf0001).collect()]
        assert diff_rows(first, expected) == []
        assert diff_rows(again, expected) == []

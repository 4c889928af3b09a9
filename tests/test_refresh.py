"""The whole-study run writes every output with the same rows as the single jobs."""

from __future__ import annotations

from blockwise.plans import jobs, summaries


def test_study_refresh_outputs(spark, sf0001):
    out = {r["output"]: r["row_count"] for r in jobs.study_refresh(spark, sf0001).collect()}
    assert set(summaries.SUMMARIES) <= set(out)
    for name in ("clean_complaints", "clean_listings", "joined", "profile_joined", "report_zone_totals"):
        assert name in out
    assert out["clean_complaints"] == jobs._clean_complaints_df(spark, sf0001).count()
    assert out["joined"] == jobs.joined_table(spark, sf0001).count()
    assert out["correlation_matrix"] == 81
    assert out["crimes_by_price"] == jobs.crimes_by_price(spark, sf0001).count()

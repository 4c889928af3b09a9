"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from blockwise.plans import jobs
from oracle_compare import diff_rows

NAMES = [
    "neighbourhood_crime_counts",
    "crimes_by_rating",
    "profile_joined",
    "complaint_zones",
    "zone_rental_crime",
    "correlation_matrix",
    "complaints_latest",
]


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_with_one_and_many_partitions(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff_rows(one, many) == []

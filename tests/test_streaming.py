"""Streams give the batch result, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil

from blockwise.plans import study
from blockwise.sources.tables import read_complaints, read_precinct_areas, read_zones
from blockwise.streaming.complaints import (
    current_neighbourhood_counts,
    current_zone_month_counts,
    start_clean_stream,
    start_neighbourhood_count_stream,
    start_zone_month_stream,
)
from oracle_compare import diff_rows


def split_into_files(spark, sf, folder, parts=4):
    """Write the complaint table as several files, returned in name order."""
    staging = folder + "-staging"
    read_complaints(spark, sf).repartition(parts).write.mode("overwrite").parquet(staging)
    return staging, sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))


def feed(staging, names, source):
    os.makedirs(source, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(staging, n), os.path.join(source, n))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_clean_stream_survives_restart(spark, sf001, tmp_out):
    staging, names = split_into_files(spark, sf001, f"{tmp_out}/c")
    source, sink, ckpt = f"{tmp_out}/src", f"{tmp_out}/sink", f"{tmp_out}/ckpt"
    areas = read_precinct_areas(spark, sf001)
    feed(staging, names[:2], source)
    run(start_clean_stream(spark, source, areas, sink, ckpt, max_files_per_trigger=1))
    feed(staging, names[2:], source)
    run(start_clean_stream(spark, source, areas, sink, ckpt, max_files_per_trigger=1))
    run(start_clean_stream(spark, source, areas, sink, ckpt))  # nothing new: no change
    expected = [tuple(r) for r in study.clean_complaints(read_complaints(spark, sf001), areas).collect()]
    got = [tuple(r) for r in spark.read.parquet(sink).collect()]
    assert diff_rows(got, expected) == []


def test_count_streams_survive_restart(spark, sf001, tmp_out):
    staging, names = split_into_files(spark, sf001, f"{tmp_out}/n")
    source = f"{tmp_out}/src"
    areas = read_precinct_areas(spark, sf001)
    zones = read_zones(spark, sf001)
    feed(staging, names[:1], source)
    run(start_neighbourhood_count_stream(spark, source, areas, f"{tmp_out}/nc", f"{tmp_out}/nck", 1, merge_every=2))
    run(start_zone_month_stream(spark, source, areas, zones, f"{tmp_out}/zm", f"{tmp_out}/zck", 1, merge_every=2))
    feed(staging, names[1:], source)
    run(start_neighbourhood_count_stream(spark, source, areas, f"{tmp_out}/nc", f"{tmp_out}/nck", 1, merge_every=2))
    run(start_zone_month_stream(spark, source, areas, zones, f"{tmp_out}/zm", f"{tmp_out}/zck", 1, merge_every=2))

    assert len(os.listdir(f"{tmp_out}/nc/merged")) == 2

    clean = study.clean_complaints(read_complaints(spark, sf001), areas)
    expected = [tuple(r) for r in study.neighbourhood_crime_counts(clean).collect()]
    got = [tuple(r) for r in current_neighbourhood_counts(spark, f"{tmp_out}/nc").collect()]
    assert diff_rows(got, expected) == []

    from blockwise.plans import zones as zp

    expected = [tuple(r) for r in zp.zone_trends(clean, zones).collect()]
    got = [tuple(r) for r in current_zone_month_counts(spark, f"{tmp_out}/zm").collect()]
    assert diff_rows(got, expected) == []

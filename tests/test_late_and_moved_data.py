"""Data that arrives late, lies on another file system, or gains a column is not lost."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from blockwise.operators.profiling import running_counts
from blockwise.operators.upsert import upsert_latest
from blockwise.plans import jobs, study
from blockwise.sources.tables import read_complaints, read_precinct_areas, read_table
from blockwise.streaming.complaints import start_clean_stream
from test_streaming import feed, run, split_into_files


def test_stream_reads_a_file_dated_ten_days_back(spark, sf0001, tmp_out):
    staging, names = split_into_files(spark, sf0001, f"{tmp_out}/c", 2)
    source, sink, checkpoint = f"{tmp_out}/src", f"{tmp_out}/sink", f"{tmp_out}/ckpt"
    areas = read_precinct_areas(spark, sf0001)
    feed(staging, names[:1], source)
    run(start_clean_stream(spark, source, areas, sink, checkpoint))
    feed(staging, names[1:], source)
    back = time.time() - 10 * 86_400
    os.utime(f"{source}/{names[1]}", (back, back))
    run(start_clean_stream(spark, source, areas, sink, checkpoint))
    assert spark.read.parquet(sink).count() == study.clean_complaints(read_complaints(spark, sf0001), areas).count()


def test_upserts_keep_both_batches_on_another_default_file_system(spark, tmp_out):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.cluster.link./shared", f"file://{tmp_out}")
    conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        for batch in ([(1, 5), (2, 5)], [(2, 9), (3, 1)]):
            frame = spark.createDataFrame(batch, "id long, at int")
            table = upsert_latest(spark, "/shared/latest", frame, "id", F.struct("at"))
        assert {tuple(r) for r in table.collect()} == {(1, 5), (2, 9), (3, 1)}
    finally:
        conf.set("fs.defaultFS", before)


def test_column_added_in_a_nested_folder_is_read(spark, tmp_out):
    folder = f"{tmp_out}/t.parquet/day=1"
    spark.range(3).write.parquet(folder)
    assert read_table(spark, tmp_out, "t").columns == ["id", "day"]
    spark.range(3).withColumn("extra", F.lit(1)).write.mode("overwrite").parquet(folder)
    assert read_table(spark, tmp_out, "t").columns == ["id", "extra", "day"]


def test_running_counts_do_not_depend_on_exchange_reuse(spark):
    values = spark.range(400_000).select(F.lit("c").alias("column"), F.col("id").cast("double").alias("num"), F.lit(1).alias("cnt"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        wrong = running_counts(values, 8).where(F.col("cum") != F.col("num") + 1)
        assert wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_second_run_leaves_the_first_result_readable(spark, sf0001):
    first = jobs.complaints_rejects(spark, sf0001)
    rows = first.count()
    second = jobs.complaints_rejects(spark, sf0001)
    assert first.count() == second.count() == rows

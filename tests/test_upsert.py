"""Latest-row tables: order, repetition and restart laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from blockwise.operators.upsert import latest_per_key, read_latest_table, stored_table, upsert_latest
from blockwise.plans.latest import complaint_rank, listing_rank, refresh_zone_months, scrape_changes
from plan_text import plan_text

DDL = "cmplnt_num bigint, rpt_dt string, law_cat_cd string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_keeps_ties_and_ranks_bad_dates_lowest(spark):
    # Complaint reports made up for the test.
    df = spark.createDataFrame(
        [
            (1, "01/02/2020", "FELONY"),
            (1, "03/04/2021", "MISDEMEANOR"),
            (1, "03/04/2021", "VIOLATION"),   # tie on the latest date: both stay
            (1, "03/04/2021", "VIOLATION"),   # exact repeat: once
            (2, "n/a", "FELONY"),
            (2, "12/31/2019", "VIOLATION"),
            (3, "n/a", "FELONY"),            # only unreadable dates: all stay
            (3, "02/30/2020", "VIOLATION"),
        ],
        DDL,
    )
    got = rows(latest_per_key(df, "cmplnt_num", complaint_rank()))
    assert got == [
        (1, "03/04/2021", "MISDEMEANOR"),
        (1, "03/04/2021", "VIOLATION"),
        (2, "12/31/2019", "VIOLATION"),
        (3, "02/30/2020", "VIOLATION"),
        (3, "n/a", "FELONY"),
    ]


def test_batches_in_any_order_and_twice(spark, tmp_out, sf001):
    from blockwise.sources.tables import read_complaints

    raw = read_complaints(spark, sf001)
    batches = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    whole = rows(latest_per_key(raw, "cmplnt_num", complaint_rank()))

    forward = f"{tmp_out}/forward"
    for b in batches:
        upsert_latest(spark, forward, b, "cmplnt_num", complaint_rank())
    backward = f"{tmp_out}/backward"
    for b in reversed(batches):
        upsert_latest(spark, backward, b, "cmplnt_num", complaint_rank())
    upsert_latest(spark, backward, batches[1], "cmplnt_num", complaint_rank())

    assert rows(read_latest_table(spark, forward)) == whole
    assert rows(read_latest_table(spark, backward)) == whole
    keys = raw.select("cmplnt_num").distinct().count()
    assert read_latest_table(spark, forward).select("cmplnt_num").distinct().count() == keys


def test_an_unfinished_merge_is_ignored(spark, tmp_out):
    import os

    df = spark.createDataFrame([(1, "01/02/2020", "FELONY")], DDL)
    upsert_latest(spark, tmp_out, df, "cmplnt_num", complaint_rank())
    # A folder without a commit marker, as a stopped merge would leave.
    os.makedirs(os.path.join(tmp_out, "version=1/key_buckets=64/key_bucket=3"))
    assert rows(read_latest_table(spark, tmp_out)) == [(1, "01/02/2020", "FELONY")]
    later = spark.createDataFrame([(1, "01/03/2020", "VIOLATION")], DDL)
    upsert_latest(spark, tmp_out, later, "cmplnt_num", complaint_rank())
    assert rows(read_latest_table(spark, tmp_out)) == [(1, "01/03/2020", "VIOLATION")]


def test_listings_one_row_per_id(spark, sf001):
    from blockwise.sources.tables import read_listings

    raw = read_listings(spark, sf001)
    latest = latest_per_key(raw, "id", listing_rank())
    assert latest.count() == raw.select("id").distinct().count()
    changes = scrape_changes(raw)
    assert changes.filter(F.col("first_scrape_id") >= F.col("last_scrape_id")).count() == 0


def test_scrape_changes_keeps_null_prices(spark):
    df = spark.createDataFrame(
        [(1, 10, None), (1, 20, "$5.00"), (1, 20, "$5.00"), (2, 10, "$1.00")],
        "id bigint, scrape_id bigint, price string",
    )
    assert [tuple(r) for r in scrape_changes(df).collect()] == [(1, 2, 10, 20, None, "$5.00")]


def test_a_one_row_batch_rewrites_one_bucket(spark, tmp_out):
    start = spark.range(2000).selectExpr("id", "1 AS at")
    upsert_latest(spark, tmp_out, start, "id", F.col("at"), buckets=8)
    before = stored_table(spark, tmp_out).folders
    table = upsert_latest(spark, tmp_out, spark.createDataFrame([(5, 9)], "id long, at int"), "id", F.col("at"))
    after = stored_table(spark, tmp_out).folders
    assert len(before) == len(after) == 8
    assert sum(before[b] != after[b] for b in before) == 1
    assert table.count() == 2000 and table.filter("at = 9").collect() == [(5, 9)]


def test_whole_rows_are_shuffled_once(spark, tmp_out):
    df = spark.range(3000).selectExpr("id % 2000 AS id", "id AS at", "repeat('x', 9) AS words")
    df.write.parquet(f"{tmp_out}/rows")
    stored = spark.read.parquet(f"{tmp_out}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    plans = [plan_text(latest_per_key(df, "id", F.col("at"))) for df in (stored, stored.repartition(16, "id"))]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [plan.count("Arguments: hashpartitioning") for plan in plans] == [2, 2]  # whole rows, and their keys and ranks
    upsert_latest(spark, f"{tmp_out}/table", stored, "id", F.col("at"), buckets=8)
    table = read_latest_table(spark, f"{tmp_out}/table")
    assert len(table.inputFiles()) == 8 and table.count() == 2000


def test_a_table_placed_by_another_hash_keeps_it(spark, tmp_out):
    old = spark.range(500).selectExpr("id", "1 AS at", "4 AS key_buckets", "CAST(pmod(xxhash64(id), 4) AS int) AS key_bucket")
    old.write.partitionBy("key_buckets", "key_bucket").parquet(f"{tmp_out}/version=0")
    table = upsert_latest(spark, tmp_out, spark.createDataFrame([(5, 9)], "id long, at int"), "id", F.col("at"))
    assert table.count() == 500 and table.filter("at = 9").collect() == [(5, 9)]


def test_an_empty_batch_changes_nothing(spark, tmp_out):
    rows_of = lambda n: spark.range(n).selectExpr("id", "1 AS at")
    assert upsert_latest(spark, tmp_out, rows_of(0), "id", F.col("at")).count() == 0
    upsert_latest(spark, tmp_out, rows_of(3), "id", F.col("at"))
    assert upsert_latest(spark, tmp_out, rows_of(0), "id", F.col("at")).count() == 3


def test_zone_months_follow_the_latest_reports(spark, tmp_out):
    # Complaint reports, areas and zones made up for the test.
    square = "array(array(struct({0}D x, 0D y), struct({1}D x, 0D y), struct({1}D x, 1D y), struct({0}D x, 1D y)))"
    zones = spark.sql(f"SELECT 1 zone_id, 'a' ntaname, {square.format(0, 1)} rings UNION ALL SELECT 2, 'b', {square.format(1, 2)}")
    areas = spark.createDataFrame([(7, "Oak")], "precinct int, neighborhood_label string")
    ddl = ("cmplnt_num long, rpt_dt string, boro_nm string, cmplnt_fr_dt string, law_cat_cd string, "
           "latitude double, longitude double, zip_code int, precinct_area int")

    def report(num, reported, kind="FELONY", x=0.5, offence="01/05/2020", boro="B"):
        return (num, reported, boro, offence, kind, 0.5, x, 1, 7)

    first = [report(1, "02/01/2020"), report(2, "02/01/2020", "VIOLATION"), report(3, "02/01/2020"), report(4, "02/01/2020")]
    second = [
        report(1, "03/01/2020", "VIOLATION", 1.5, "02/05/2020"),  # moves zone, month and kind
        report(2, "03/01/2020", boro=None),                       # fails cleaning now
        report(3, "01/01/2020", x=1.5),                           # older than what is known
        report(4, "02/01/2020", boro="C"),                        # same date, same place: once
    ]
    expected = [(1, "2020-01", 2, 0), (2, "2020-02", 0, 1)]
    for name, batches in (("ab", [first, second]), ("ba", [second, first]), ("aba", [first, second, first])):
        latest, counts = f"{tmp_out}/{name}/latest", f"{tmp_out}/{name}/counts"
        for batch in batches:
            upsert_latest(spark, latest, spark.createDataFrame(batch, ddl), "cmplnt_num", complaint_rank())
            if name != "ba":  # there, the count after the first merge never ran
                refresh_zone_months(spark, latest, counts, areas, zones)
        assert rows(refresh_zone_months(spark, latest, counts, areas, zones)) == expected
        assert rows(refresh_zone_months(spark, latest, counts, areas, zones)) == expected
    nothing = refresh_zone_months(spark, f"{tmp_out}/none", f"{tmp_out}/none-counts", areas, zones)
    assert nothing.count() == 0

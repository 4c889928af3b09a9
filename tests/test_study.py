"""Cleaning, name splitting, counting and joining on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from blockwise.plans import study
from plan_text import plan_text

COMPLAINT_DDL = (
    "cmplnt_num bigint, rpt_dt string, boro_nm string, cmplnt_fr_dt string, law_cat_cd string, "
    "latitude double, longitude double, zip_code int, precinct_area int, parks_nm string"
)


def complaints(spark, rows):
    # Complaint rows here are made up for the test.
    return spark.createDataFrame(rows, COMPLAINT_DDL)


def areas(spark, rows):
    return spark.createDataFrame(rows, "precinct int, neighborhood_label string")


def row(n, boro="NORTH", date="01/02/2020", law="FELONY", lat=40.6, lon=-73.9, zip_code=11201, area=1, park=None):
    return (n, "01/03/2020", boro, date, law, lat, lon, zip_code, area, park)


def test_clean_complaints_rules(spark):
    raw = complaints(
        spark,
        [
            row(1),
            row(2, park="PARK"),            # a null elsewhere keeps the row
            row(3, boro=None),               # null study field
            row(4, lat=float("nan")),        # NaN coordinate
            row(5, date="12/31/2016"),       # before the cutoff
            row(6, date="01/01/2017", law="MISDEMEANOR"),
            row(7, date="02/30/2020"),       # impossible date
            row(8, date="3/4/2020"),         # unpadded date
            row(9, area=99),                 # precinct not listed
            row(10, area=2),                 # placeholder label
            row(11, law="Felony"),
            row(1),                          # exact repeat
        ],
    )
    lookup = areas(spark, [(1, "Oak, Elm, and Long Island"), (2, "Unknown")])
    clean = study.clean_complaints(raw, lookup)
    assert clean.columns == study.CLEAN_COMPLAINT_COLUMNS
    got = sorted((r["cmplnt_fr_dt"], r["law_cat_cd"], r["binary_col"]) for r in clean.collect())
    assert got == sorted(
        [
            ("01/02/2020", "FELONY", 1),
            ("01/02/2020", "FELONY", 1),
            ("01/02/2020", "FELONY", 1),
            ("01/01/2017", "MISDEMEANOR", 0),
            ("01/02/2020", "Felony", 0),
        ]
    )
    rejects = {r["cmplnt_num"]: r["reason"] for r in study.complaints_rejects(raw, lookup).collect()}
    assert rejects == {
        3: "null_field",
        4: "null_field",
        5: "before_cutoff",
        7: "bad_date",
        8: "bad_date",
        9: "unknown_precinct",
        10: "unknown_precinct",
    }
    assert clean.count() + study.complaints_rejects(raw, lookup).count() == raw.count()


def test_label_split_and_counts(spark):
    clean = spark.createDataFrame(
        [("Oak, Elm, and Long Island", 1)] * 3
        + [("Oak and Elm", 1)] * 3
        + [("Oak", 1)] * 2
        + [("Oak", 0)]
        + [("Highland Park and Sand Point", 0)]
        + [("Birch  Crossing, North Maple ", 1)],
        "neighborhood_label string, binary_col int",
    )
    counts = {r[0]: (r[1], r[2]) for r in study.neighbourhood_crime_counts(clean).collect()}
    assert counts["oak"] == (1, 8)
    assert counts["elm"] == (0, 6)
    assert counts[" long island"] == (0, 3)
    assert counts["highland park"] == (1, 0)
    assert counts["sand point"] == (1, 0)
    assert counts["birch  crossing"] == (0, 1)
    assert counts["north maple "] == (0, 1)
    trimmed = {r[0]: (r[1], r[2]) for r in study.neighbourhood_crime_counts(clean, trim=True).collect()}
    assert trimmed["long island"] == (0, 3)
    assert trimmed["north maple"] == (0, 1)
    assert " long island" not in trimmed


def test_counts_are_aggregated_before_the_split(spark):
    clean = spark.createDataFrame([("Oak and Elm", 1)], "neighborhood_label string, binary_col int")
    plan = plan_text(study.neighbourhood_crime_counts(clean))
    # the generator must sit above the first aggregation
    assert plan.index("Generate") < plan.rindex("HashAggregate")


LISTING_DDL = (
    "id bigint, scrape_id bigint, price string, review_scores_rating double, neighbourhood_cleansed string, "
    "host_neighbourhood string, host_is_superhost string, host_identity_verified string, "
    "host_total_listings_count int, number_of_reviews int"
)


def test_clean_listings_and_rejects(spark):
    # Listing rows made up for the test.
    raw = spark.createDataFrame(
        [
            (1, 1, "$85.00", 4.8, "Oak", "OAK", "t", "f", 2, 10),
            (2, 1, "$1,250.00", 4.9, "Oak", "Elm", "f", "t", None, 3),
            (3, 1, "$40.00", None, "Elm ", "elm", None, None, 1, 0),
            (4, 1, None, 3.0, "Elm", None, "t", "t", 1, 0),
            (1, 1, "$85.00", 4.8, "Oak", "OAK", "t", "f", 2, 10),
        ],
        LISTING_DDL,
    )
    clean = study.clean_listings(raw)
    assert clean.columns == study.CLEAN_LISTING_COLUMNS
    assert [tuple(r) for r in clean.collect()] == [(2, 10, 80, 4.75, "oak", 1, 0, 1)] * 2
    corrected = sorted((tuple(r) for r in study.clean_listings(raw, corrected=True).collect()), key=str)
    assert corrected == sorted([(2, 10, 80, 4.8, "oak", 1, 0, 1)] * 2 + [(None, 3, 1250, 4.9, "oak", 0, 1, 0)], key=str)
    rejects = sorted((r["id"], r["reason"]) for r in study.listings_rejects(raw).collect())
    assert rejects == [(2, "bad_price"), (3, "no_rating"), (4, "bad_price")]


def test_enrich_keeps_repeats_and_drops_unmatched(spark):
    listings = spark.createDataFrame(
        [(1, 2, 80, 4.5, "oak", 1, 0, 1), (1, 2, 80, 4.5, "oak", 1, 0, 1), (5, 6, 90, 3.0, "pine", 0, 0, 0)],
        "host_total_listings_count int, number_of_reviews int, price_range int, rating_range double, "
        "neighbourhood_lower string, superhost int, host_verified int, neighbourhood_match int",
    )
    counts = spark.createDataFrame([("oak", 3, 4)], "neighbourhood_lower string, non_felony_crimes bigint, felony_crimes bigint")
    joined = study.enrich_listings(listings, counts)
    assert joined.columns == study.JOINED_COLUMNS
    assert joined.count() == 2
    unmatched = study.unmatched_neighbourhoods(listings, counts).collect()
    assert [(r[0], r[1]) for r in unmatched] == [("pine", 1)]
    summary = study.neighbourhood_summary(listings, counts).collect()
    assert [tuple(r) for r in summary] == [("oak", 2, 80.0, 4.5, 3, 4)]


def test_clean_scan_reads_only_study_columns(spark, sf001):
    from blockwise.sources.tables import read_complaints, read_precinct_areas

    clean = study.clean_complaints(read_complaints(spark, sf001), read_precinct_areas(spark, sf001))
    plan = plan_text(clean)
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "cmplnt_fr_dt" in line][0]
    assert "cmplnt_num" not in scan and "ofns_desc" not in scan
    assert "BroadcastHashJoin" in plan

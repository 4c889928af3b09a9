"""Changes between a listing's scrapes; the rows are made up for the test."""

from blockwise.plans.latest import revisions

SCHEMA = "id long, scrape_id long, last_scraped string, price string, beds int, license string"


def test_changes_follow_the_order_of_scrapes(spark):
    rows = [
        (1, 30, "c", "$12.00", 2, None),
        (1, 10, "a", "$10.00", 2, "L1"),
        (1, 20, "b", "$10.00", 3, "L1"),
        (1, 20, "b", "$10.00", 3, "L1"),  # a copy
        (2, 10, "a", "$5.00", 1, None),  # seen once
        (3, 10, "a", "$5.00", None, None),  # unchanged
        (3, 30, "c", "$5.00", None, None),
        (4, 10, "a", None, None, ""),
        (4, 30, "c", None, 1, None),
        (None, 10, "a", "$1.00", 1, None),
        (None, 20, "b", "$2.00", 1, None),
        (5, None, None, "$1.00", 1, None),
        (5, 10, "a", "$2.00", 1, None),
    ]
    found = revisions(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["id", "previous_scrape_id", "scrape_id", "column_name", "old_value", "new_value"]
    assert {tuple(r) for r in found.collect()} == {
        (1, 10, 20, "beds", "2", "3"),
        (1, 20, 30, "beds", "3", "2"),
        (1, 20, 30, "price", "$10.00", "$12.00"),
        (1, 20, 30, "license", "L1", None),
        (4, 10, 30, "beds", None, "1"),
        (4, 10, 30, "license", "", None),
    }
    assert found.count() == 6


def test_no_listings(spark):
    assert revisions(spark.createDataFrame([], SCHEMA)).count() == 0

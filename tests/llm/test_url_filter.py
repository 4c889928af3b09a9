"""Url rules against a plain version, and the classifier on held-out urls; all urls are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from blockwise.llm import url_filter, url_labels
from blockwise.llm.url_filter import classify_urls, matching_rule, url_parts

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
URLS = {
    "http://Example.com/en/1?x=/a#b": ("example.com", "/en/1", "example.com/en/"),
    "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
    "https://a.WWW.example.com/en/x": ("a.www.example.com", "/en/x", "www.example.com/en/"),
    "https://badexample.com/en/x": ("badexample.com", "/en/x", "com/"),
    "https://example.com": ("example.com", "", None),
    "https://example.com?q=://y/": ("example.com", "", None),
    "https://com/": ("com", "/", "com/"),
    "ftp://x.net/es/É#/": ("x.net", "/es/É", "net/es/"),
    "https://x.net/ES/": ("x.net", "/ES/", None),
    "no scheme.com/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_parts_and_rules(spark):
    host, path = url_parts(F.col("url"))
    frame = spark.createDataFrame([(u,) for u in URLS], "url string")
    out = frame.select("url", host.alias("h"), path.alias("p"), matching_rule(host, path, RULES)["rule"].alias("r")).collect()
    assert {r.url: (r.h, r.p, r.r) for r in out} == URLS


def test_classifier_on_held_out_urls(spark):
    rng = random.Random(2)

    def some(words):
        return f"{rng.choice(words)}{rng.randrange(99)}.example", f"/{rng.choice(words)}/{rng.randrange(999)}"

    good, bad = ["garden", "library", "science"], ["casino", "jackpot", "pokies"]
    rows = [(*some(good), "allow") for _ in range(200)] + [(*some(bad), "block") for _ in range(200)]
    rng.shuffle(rows)
    schema = "host string, path string, verdict string"
    odd = [("", "", "x"), ("casino", "/jackpot" * 5000, "block")]
    out = classify_urls(spark.createDataFrame(rows[300:] + odd, schema), spark.createDataFrame(rows[:300], schema)).collect()
    assert len(out) == 102 and sum(r.learned == r.verdict for r in out) >= 96
    one = classify_urls(spark.createDataFrame(rows[:3], schema), spark.createDataFrame([("a", "/", "block")], schema))
    assert {r.learned for r in one.collect()} == {"block"}
    assert {r.learned for r in classify_urls(one.drop("learned"), one.drop("learned").limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("ending", url_labels.ENDINGS)
def test_new_urls_are_judged_under_every_ending(spark, judged, ending):
    found = {r["host"].rpartition("." + ending)[0]: r["learned"] for r in judged if r["host"].endswith("." + ending)}
    assert found == {
        "citylibrary": "allow", "www.travel-recipes": "allow", "thther.example": "allow", "qorvu": "allow",
        "bestcasinobonus": "block", "free-poker-slots": "block", "www.xxxporn": "block",
    }


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up hosts that the labelled table lacks."""
    paths = {"citylibrary": "/en/hours", "www.travel-recipes": "/es/12", "thther.example": "/en/685", "qorvu": "/",
             "bestcasinobonus": "/en/play", "free-poker-slots": "/", "www.xxxporn": "/fr/1"}
    rows = [(f"{host}.{end}", path) for host, path in paths.items() for end in url_labels.ENDINGS]
    labelled = url_labels.labelled_urls(spark)
    assert not {h for h, _ in rows} & {r["host"] for r in labelled.collect()}
    return url_filter.classify_urls(spark.createDataFrame(rows, "host string, path string"), labelled).collect()

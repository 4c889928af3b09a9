"""A small table of labelled urls, from which the url classifier learns.

Every url is made up from words that are typical of wanted or unwanted sites, or from
meaningless syllables, which stand for all the sites about which an address says nothing and
are allowed.  All domain endings and path forms occur with both verdicts, so neither
decides by itself.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

WANTED = (
    "library", "museum", "school", "university", "science", "history", "news", "weather", "recipes", "garden", "travel", "health",
    "hospital", "city", "council", "railway", "books", "music", "research", "journal", "docs", "manual", "forum", "wiki", "sports",
    "nature", "teacher", "language", "software", "archive",
)
UNWANTED = (
    "casino", "poker", "betting", "jackpot", "slots", "roulette", "porn", "xxx", "sexcam", "escort", "viagra", "cialis", "pills",
    "steroids", "warez", "torrent", "keygen", "cracked", "phishing", "malware", "replica", "payday", "freemoney", "clickbait",
    "spam", "hookup", "nude", "lottery", "gambling", "fakeid",
)
SYLLABLES = ("an", "ther", "in", "ex", "ample", "te", "ra", "li", "mo", "su", "ke", "site", "web", "my")
ENDINGS = ("com", "org", "net", "edu", "io", "info", "co.uk", "de", "fr", "es")
HOSTS = ("{a}.{end}", "www.{a}{b}.{end}", "{b}-{a}.{end}", "{a}.{b}.{end}")
PATHS = ("", "/", "/{b}", "/en/{b}", "/es/685", "/fr/{b}.html", "/de/12/{a}", "/{b}/2021/05/", "/en/42", "/index.html")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``host, path, verdict``: about two thousand urls."""
    blank = [a + b for a, b in product(SYLLABLES, repeat=2)]
    rows = []
    for verdict, words, others in (("allow", WANTED, blank), ("block", UNWANTED, blank), ("allow", blank, blank[::-1])):
        for n, (word, ending) in enumerate(product(words, ENDINGS)):
            parts = {"a": word, "b": others[(7 * n + 3) % len(others)], "end": ending}
            rows.append((HOSTS[n % 3 if n % 7 else 3].format(**parts), PATHS[n // 3 % len(PATHS)].format(**parts), verdict))
    return spark.createDataFrame(rows, "host string, path string, verdict string")

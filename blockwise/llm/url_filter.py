"""Allow or block urls: explicit rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled urls.

Defined cases: a null url, or one without ``://``, has an empty host and path, fits no
rule and is judged by the classifier; repeated urls get equal verdicts; with labels of
one class only, that class is the verdict, and without labels everything is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.llm.tables import materialise

ALLOW, BLOCK = "allow", "block"
_GRAMS = (3, 4, 5)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``, both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest of ``rules`` (verdict, host/path) that fits, else null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        at = rule.index("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule[:at]) & path.startswith(rule[at:])
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Marked character n-grams: those of the host never equal those of the path."""

    def of(mark: str, size: int):
        def gram(letters: Column) -> Column:
            return F.transform(letters, lambda _, i: F.concat(F.lit(mark), F.array_join(F.slice(letters, i + 1, size), "")))

        return gram

    parts = (("h", F.concat(F.lit("^"), host, F.lit("$"))), ("p", F.concat(F.lit("^"), path, F.lit("$"))))
    # a one-element transform splits a part once for all of its n-grams
    return F.array_distinct(F.concat(*(F.transform(F.array(F.split(part, "")), of(mark, n))[0] for mark, part in parts for n in _GRAMS)))


def classify_urls(urls: DataFrame, labelled: DataFrame, max_labelled: int = 5000, features: int = 1 << 14) -> DataFrame:
    """Rows of ``urls(host, path, ...)`` with column ``learned``: allow or block.

    ``labelled(host, path, verdict)`` may be of any size; at most ``max_labelled`` distinct
    urls of each verdict train the model, chosen by a hash.
    """
    order = [F.xxhash64("host", "path"), F.col("host"), F.col("path")]
    chosen = [labelled.where(F.col("verdict") == v).select("host", "path").distinct().orderBy(*order).limit(max_labelled) for v in (ALLOW, BLOCK)]
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    training = materialise(
        chosen[0].withColumn("label", F.lit(0.0)).union(chosen[1].withColumn("label", F.lit(1.0))).coalesce(1), "labelled-urls"
    )
    classes = [r["label"] for r in training.select("label").distinct().collect()]
    if len(classes) < 2:
        return urls.withColumn("learned", F.lit(BLOCK if classes == [1.0] else ALLOW))
    model = LogisticRegression(regParam=1e-3, maxIter=40).fit(
        hashing.transform(training.withColumn("grams", _grams(F.col("host"), F.col("path")))).select("label", "features")
    )
    packed = urls.select(F.struct("*").alias("row"), _grams(F.col("host"), F.col("path")).alias("grams"))
    blocked = vector_to_array("probability")[1] >= 0.5
    return model.transform(hashing.transform(packed)).select("row.*", F.when(blocked, BLOCK).otherwise(ALLOW).alias("learned"))

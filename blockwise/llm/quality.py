"""Text quality rules as a short-circuit cascade.

Every rule is a condition over a text and its measurements that rejects the text.  The
cost and the selectivity of each rule are estimated on a sample, and the rules are
ordered by rejections per cost, so that most bad texts fall at a cheap rule and
later rules never see them.  The order changes the work, not the verdict.

All steps are built-in functions that run where the data is.  The measurements take
time in proportion to a text's length, or nearly so: repeated passages are found by
sorting hashes of five words.

Defined cases: a null or blank text has no words and zero measurements; repeated rows
get equal results; an empty table keeps the rules in the order given.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.llm.tables import BLANKS, materialise

_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def default_rules() -> dict[str, Column]:
    """Conditions over ``text`` and the MEASURES that reject; each tolerates some noise in a sound text."""

    def left(pattern: str) -> Column:
        """Characters of the text that are not removed by ``pattern``."""
        return F.length(F.regexp_replace("text", pattern, ""))

    return {
        "symbols": F.col("n_symbols") > 0.5 * F.col("n_words"),
        "word length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
        "repeated lines": F.col("n_dup_lines") > 0.3 * (left(r"[^\n]+") + 1),
        "capitals": left(r"[^\p{Lu}]+") > 0.5 * F.col("word_chars"),
        "few letters": left(r"[^\p{L}]+") < 0.5 * F.col("word_chars"),
    }


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words within windows that occur more than once; ``windows`` holds one hash per start."""

    def by_hash(ordered: Column) -> Column:
        last = F.size(ordered)

        def repeated(item: Column, k: Column) -> Column:
            return ((k > 0) & (F.get(ordered, k - 1)["hash"] == item["hash"])) | (
                (k < last - 1) & (F.get(ordered, k + 1)["hash"] == item["hash"])
            )

        return F.sort_array(F.transform(F.filter(ordered, repeated), lambda item: item["start"]))

    def add(total: Column, start: Column) -> Column:
        fresh = F.least(F.lit(WINDOW), start + WINDOW - total["end"])
        return F.struct((start + WINDOW).alias("end"), (total["words"] + fresh).alias("words"))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    count = F.aggregate(_bound(pairs, by_hash), none, add, lambda total: total["words"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(count)


def _repeat_words(words: Column) -> Column:
    def of_hashes(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
        return _bound(F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW)))), _covered)

    return _bound(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` (null: empty) and the MEASURES of every row."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _GAP))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def measures(own: Column) -> Column:
        values = (
            F.size(own),
            F.length(F.array_join(own, "")),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
            _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            _repeat_words(own),
        )
        return F.struct(*(v.cast("long").alias(name) for name, v in zip(MEASURES, values)))

    # inline makes the struct's columns from one evaluation
    return texts.select("doc_id", "text", F.inline(F.transform(F.array(words), measures)))


def order_rules(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = 2000) -> list[str]:
    """Names of ``rules`` by rejections per second, estimated on about ``sample_rows`` random rows."""
    rows = docs.count()
    if not rows:
        return list(rules)
    sample = materialise(measured(docs.sample(min(1.0, sample_rows / rows), seed=11)), "quality-sample")

    def timed(condition: Column) -> tuple[float, int]:
        runs = []
        for _ in range(2):  # the first run also compiles the condition
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            runs.append(time.perf_counter() - began)
        return min(runs), rejected

    idle = timed(F.col("n_words") < 0)[0]
    worth = {}
    for name, condition in rules.items():
        seconds, rejected = timed(condition)
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def first_failed(rules: Mapping[str, Column], order: Sequence[str]) -> Column:
    """Name of the first rule in ``order`` that rejects the row, else null; later rules are not evaluated."""
    failed = F.lit(None).cast("string")
    for name in reversed(order):
        failed = F.when(rules[name], name).otherwise(failed)
    return failed


def judge(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the MEASURES, ``base_failed`` and ``kept`` for every row.

    Texts that are too short or mostly repeat themselves fail the base check and skip the
    cascade of ``rules``.
    """
    rules = rules or default_rules()
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    order = order_rules(docs, rules)
    kept = F.when(base, False).otherwise(first_failed(rules, order).isNull())
    return measured(docs).select("doc_id", *MEASURES, base.alias("base_failed"), kept.alias("kept"))

"""The most similarly spelt name, by edits, of every name in a list.

Two names at most ``k`` edits apart share most of their short letter runs: with runs of two
letters, all but ``2 k`` of them.  Put in one order, the first ``2 k + 1`` runs of both
then have one in common, so names are joined on those and only such pairs are measured.
Names too short for that are compared with names of nearly their length.  The search
starts with few edits and goes on with more for the names that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.runtime import written_once

_RUN = 2
_FIRST_EDITS = 2


def _runs(name: Column) -> Column:
    """Runs of two letters, numbered where they repeat, in an order in which every letter pair is equally likely first."""
    found = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - 1, F.lit(1))), lambda i: F.substring(name, i, _RUN))
    runs = F.filter(found, lambda r: F.char_length(r) == _RUN)
    numbered = F.transform(runs, lambda r, i: F.struct(r.alias("run"), F.size(F.filter(F.slice(runs, 1, i), lambda o: o == r)).alias("nth")))
    return F.array_sort(F.transform(numbered, lambda r: F.xxhash64(r["run"], r["nth"])))


def nearest_names(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """``name, suggested_name, edits`` for every distinct ``name`` of ``names``.

    ``candidates(name)`` are the names to choose from.  An edit inserts, deletes or replaces one
    character; of several nearest names the first in code-point order wins.  Without
    candidates both results are null.
    """
    asked = names.where("name is not null").select("name").distinct()
    asked = written_once(asked.withColumns({"runs": _runs(F.col("name")), "size": F.length("name")}), "asked-names")
    known = candidates.where("name is not null").select(F.col("name").alias("suggested_name")).distinct()
    known = written_once(known.withColumns({"known_runs": _runs(F.col("suggested_name")), "known_size": F.length("suggested_name")}), "known-names")
    longest = known.agg(F.max("known_size")).first()[0]
    found, left, edits = [], asked, _FIRST_EDITS
    while longest is not None and not left.isEmpty():
        lost = _RUN * edits
        short = F.size("runs") <= lost
        start = F.lit(lost + 1)
        by_run = left.where(~short).withColumn("key", F.explode(F.slice("runs", F.lit(1), start)))
        runs = known.withColumn("key", F.explode(F.slice("known_runs", F.lit(1), start)))
        by_size = left.where(short).withColumn("key", F.explode(F.sequence(F.col("size") - edits, F.col("size") + edits)))
        pairs = by_run.join(runs, "key").select("name", "suggested_name", "size", "known_size").union(
            by_size.join(known.withColumn("key", F.col("known_size")), "key").select("name", "suggested_name", "size", "known_size")
        )
        near = pairs.where(F.abs(F.col("size") - F.col("known_size")) <= edits).select("name", "suggested_name").distinct()
        measured = near.withColumn("edits", F.levenshtein("name", "suggested_name")).where(F.col("edits") <= edits)
        best = measured.groupBy("name").agg(F.min(F.struct("edits", "suggested_name")).alias("best"))
        best = written_once(best.select("name", "best.suggested_name", "best.edits"), "nearest-names")
        found.append(best)
        left = written_once(left.join(best, "name", "left_anti"), "names-left")
        edits *= 3
    out = asked.select("name", F.lit(None).cast("string").alias("suggested_name"), F.lit(None).cast("int").alias("edits"))
    if longest is None:
        return out
    out = out.limit(0)
    for part in found:
        out = out.union(part)
    return out

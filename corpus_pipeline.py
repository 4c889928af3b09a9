"""Turn the ``documents`` table into packed training sequences.

Each stage takes (spark, docs, data folder) and works on all that the stage before it
kept.  Its result is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm import jobs, language, line_dedup, packing, simhash, toxicity
from blockwise.llm.tables import materialise, read_table

# Log-likelihood per letter below which a text is in none of the learned languages: clean texts
# have -1.3 to -3.2, other languages and random letters -5.6 and less.
LEAST_FIT = -4.0


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold, by a model fitted on ``labels``."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < jobs.TOXIC_SCORE).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that have letters and read like one of the languages of the table.

    Garbled texts and those in a language that no row is labelled with go; without any
    labelled rows all go.
    """
    model = language.fit_languages(docs, jobs.default_pieces())
    found = language.language_of(spark, F.col("text"), model)
    return docs.where(found["fit"] >= LEAST_FIT)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; ``n_chars`` follows the text."""
    kept = line_dedup.drop_shared_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near-duplicate rows, the one with the smallest id.

    Rows without an id are grouped like others and kept when no row of their group has
    one; of rows that share the smallest id one is kept.
    """
    # ids may be missing or repeated; written down, as a second evaluation could number the rows otherwise
    keyed = materialise(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed")
    groups = simhash.near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle=3, max_bits=3)
    members = groups.select(F.col("doc_id").alias("key"), "component_id").join(keyed.select("key", "row.doc_id"), "key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.key")
    return keyed.join(kept, "key", "left_semi").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, jobs.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over ``documents``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Corpus jobs: functions of (spark, data folder) over the folder's text tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm import alignment, bpe, language, line_dedup, neighbours, packing, quality, sharding, simhash, toxicity, url_filter, url_labels, vector_codes, warc
from blockwise.llm.tables import id_bucket, materialise, read_table


# A text is taken as toxic from this score on.
TOXIC_SCORE = 0.3

# The url rules in force: verdict, then host and path.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_pieces() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as shared, and a digest of the kept text."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: its token count and digests of its ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())


def document_languages(spark: SparkSession, data_dir: str, pieces_file: str | None = None) -> DataFrame:
    """Per document: its predicted language; a third of the documents are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_bucket("doc_id", 3) == 1
    model = language.fit_languages(docs.where(~held_out), pieces_file or default_pieces())
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity; the labels of a quarter of the documents are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("row.doc_id", "row.held_out", "score").withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: allow or block, by the longest fitting rule or else by the classifier."""
    host, path = url_filter.url_parts(F.col("url"))
    urls = read_table(spark, data_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    ruled = urls.withColumn("fit", url_filter.matching_rule(F.col("host"), F.col("path"), URL_RULES))
    judged = url_filter.classify_urls(ruled, url_labels.labelled_urls(spark))
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "learned").alias("verdict")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its record as read back from the normalised web archives."""
    return warc.archive_round_trip(read_table(spark, data_dir, "pages")).drop("payload")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measurements, whether it fails the base check, and whether all rules keep it."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings, by cosine, of every fiftieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Per document: its size and checksum, and its slot in the shard that the shuffle gives it."""
    placed = sharding.shuffle_into_shards(read_table(spark, data_dir, "documents"), ["doc_id", "xxhash64(text)"], shards)
    text = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    return placed.select(
        "row.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        # shard sizes are at most one row apart
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: its four-byte code, its coding error, and the error summed over its label."""
    coded = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    books = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    rows = coded.rows.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    labels = materialise(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books).alias("codebooks_sha256")
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """Per document: how the tokens of the two tokenizers group and link, and how common its links are."""
    tokenizers = alignment.TokenizerPair(tokenizer_file or default_tokenizer(), pieces_file or default_pieces())
    aligned = alignment.align(read_table(spark, data_dir, "documents"), tokenizers)
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return alignment.count_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), tokenizers)

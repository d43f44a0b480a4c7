"""The text jobs over a folder of landed tables, each of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm import (
    bpe, exact_dedup, mixing, near_dedup, periodic_runs as runs, quality, repeats, spot_signatures, token_counts, top_matches, toxicity, url_filter,
)
from wardcast.llm.labels import training_fold
from wardcast.sources.tables import table_path

RANKS, TOKENIZER = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"
MOST_TOKENS = 2048
URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
]


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as counts and digests."""
    ranks = tokenizer_file(RANKS)
    ids = _read(spark, base, "documents").select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", "ids", bpe.decode(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of near duplicates by pairs of words, and whether it stands for it."""
    return near_dedup.near_duplicates(_read(spark, base, "documents"), shingle=2)


def fingerprint_edits(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return spot_signatures.compare_with_edits(_read(spark, base, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.as_text(F.col("signatures")).alias("fingerprint"),
        spot_signatures.as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    counts = token_counts.cached_counts(_read(spark, base, "documents"), tokenizer_file(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def _with_fold(scores: DataFrame, least: float) -> DataFrame:
    return scores.select(
        "doc_id", (~training_fold()).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document, learned from two thirds of the labels."""
    labels = _read(spark, base, "labels").filter(training_fold())
    return _with_fold(quality.score_quality(_read(spark, base, "documents"), labels), 0.5)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels."""
    labels = _read(spark, base, "labels").filter(training_fold())
    return _with_fold(toxicity.score_toxicity(_read(spark, base, "documents"), labels), 0.7)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each document without the passages that documents before it hold."""
    return repeats.remove_repeats(_read(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of identical texts, and the one that stays."""
    return exact_dedup.find_copies(_read(spark, base, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block each crawled page by its address."""
    return url_filter.judge_urls(_read(spark, base, "pages"), URL_RULES)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a weighted mix of sources takes of each document."""
    return mixing.plan_mix(_read(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many runs each document has, the one with the most periods, and digests of all runs and
    of the text without their repeats."""
    found = docs.select("doc_id", runs.collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"] / r["period"], r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one, by inner products of components in 1/1024."""
    rows = _read(spark, base, "embeddings")
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = rows.filter(usable).select("vec_id", F.transform(x, lambda c: F.floor(1024 * c)).alias("vector"))
    found = top_matches.top_matches(vectors, F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")

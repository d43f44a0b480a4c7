"""Exact copies of documents, found by combining full texts in three steps.

Each map task first collapses the copies it holds. The survivors meet by digest and salt, so a
text that makes up a third of the corpus is merged by many tasks, and then once more by digest
alone. Every step groups by the full text beside its digest, so two texts that share a digest
never merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.session import run_folder


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 16,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """``doc_id, digest, keep_id, group_size, kept`` for every row of ``docs``.

    ``keep_id`` is the largest id among the rows with the same text. A missing text counts as
    empty. Rows without an id never stay in place of a row that has one: their ``kept`` is true
    only if no row of their group has an id. Rows that repeat an id and text are all marked alike.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).withColumn("digest", digest(F.col("text")))
    merged = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "text", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    )
    # Written and read again: the join below then shuffles both of its sides itself, and Spark
    # can split the partition of a digest that many rows share.
    path = run_folder(docs.sparkSession, "exact-copies")
    merged.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count("*").alias("texts")
    ).write.parquet(path)
    groups = docs.sparkSession.read.parquet(path)
    found = rows.select("doc_id", "digest").join(groups.filter("texts = 1").drop("texts"), "digest")
    shared = groups.filter("texts > 1").select("digest")
    if not shared.isEmpty():  # different texts under one digest: tell them apart by the text itself
        unclear = rows.join(shared, "digest", "left_semi")
        by_text = unclear.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        found = found.unionByName(unclear.join(by_text, "text").drop("text"))
    return found.select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest id.

    All columns stay. Of rows that repeat an id and its text, one stays.
    """
    keep = (
        find_copies(docs, id_col, text_col).filter("kept").select(F.col("doc_id").alias("_kept_id"), "digest")
        .withColumnRenamed("digest", "_kept_digest").distinct()
    )
    digest = sha256(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = docs.withColumn("_digest", digest)
    kept = rows.join(
        keep, rows[id_col].eqNullSafe(keep["_kept_id"]) & (rows["_digest"] == keep["_kept_digest"]), "left_semi"
    )
    return kept.dropDuplicates([id_col, "_digest"]).drop("_digest")

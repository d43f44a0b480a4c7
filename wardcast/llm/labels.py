"""Bounded samples of labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int, seed: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` that have a label 0 or 1, with it as ``label``: about ``most / 2`` of each class.

    Documents are chosen by a hash of their id, so reruns choose the same. Missing and other
    labels are left out; of several labels of a document, the largest counts.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.max(label).alias("label"))
    counts = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64(F.lit(seed), "_id"), F.lit(1_000_000))
    share = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col("label") == value, round(1_000_000 * min(1.0, most / 2 / n))).otherwise(share)
    # About ``most`` rows at any size of the corpus, so the texts needn't be shuffled to meet them.
    return docs.join(F.broadcast(known.filter(place < share)), F.col(id_col) == F.col("_id")).drop("_id")


def training_fold(id_col: str = "doc_id"):
    """Two thirds of all ids, by a checksum; the other third is held out."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(3)) != 1

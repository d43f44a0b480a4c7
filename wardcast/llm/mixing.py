"""Mix sources to target weights by handing out equal blocks of words.

The words of a source are laid out in a seeded order, in parts of bounded size. Each shard of the
corpus holds parts of several sources and hands its blocks to them by the highest quotients of
Sainte-Lague's rule, so every part gets a whole number of blocks. A part then takes its first
blocks in the seeded order, starting again from the front when it has to repeat.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
MOST = 3  # times that a word may be taken


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), most: float = MOST
) -> dict[str | None, float]:
    """Words to take from each source. Sources in code point order, a missing name last, get the
    weights in turn; what would exceed ``most`` times a source's size goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, free = float(sum(sizes.values())), {}, list(order)
    while free:
        share = left / sum(weight[s] for s in free)
        full = [s for s in free if share * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in free}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            free.remove(s)
    return targets


def apportion(wanted: Sequence[float], limits: Sequence[int], blocks: int) -> list[int]:
    """Hand out ``blocks`` one by one, each to the largest ``wanted / (2 * held + 1)``.

    The blocks that every order of hand-outs would give come in one step, so the loop runs about
    as often as there are parties, however many blocks there are. No party exceeds its limit.
    """
    total, n = sum(wanted), len(wanted)
    sure = max(0.0, blocks - n / 2) / total if total > 0 else 0
    held = [min(int(w * sure + 0.5), m) for w, m in zip(wanted, limits, strict=True)]
    heap = [(-w / (2 * h + 1), i) for i, (w, h, m) in enumerate(zip(wanted, held, limits, strict=True)) if h < m and w > 0]
    heapq.heapify(heap)
    for _ in range(blocks - sum(held)):
        if not heap:
            break
        _, i = heapq.heappop(heap)
        held[i] += 1
        if held[i] < limits[i]:
            heapq.heappush(heap, (-wanted[i] / (2 * held[i] + 1), i))
    return held


def _place(parts: Column, seed: int, id_col: str, source_col: str) -> tuple[Column, Column]:
    """A document's part of its source, and its place in the seeded order."""
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col))
    return F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), parts).cast("int"), key


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    block_words: int = 16,
    part_words: int = 1_000_000,
    seed: int = 7,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` and the place in the mix of every row.

    ``taken`` counts the words that the mix takes of the document, repeats included: never more
    than three times its size, and 0 for a missing or empty text. A missing source is a source of
    its own. One row for each source reaches the driver; no text does.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "mix-sizes")
    docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")
    ).write.parquet(path)
    sized = spark.read.parquet(path)
    sizes = {r[0]: int(r[1]) for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_targets(sizes, weights)
    shards = max(1, -(-sum(sizes.values()) // part_words))
    rows = [
        (s, n, targets[s], max(1, -(-n // part_words)), i) for i, (s, n) in enumerate(sorted(sizes.items(), key=lambda x: (x[0] is None, x[0] or "")))
    ]
    sources = spark.createDataFrame(rows, "name string, source_size long, target double, parts int, nth int")
    part, key = _place(F.col("parts"), seed, "doc_id", "source")
    placed = (
        sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("part", part).withColumn("place", key)
    )
    amounts = (
        placed.groupBy("nth", "part").agg(
            F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size")
        )
        .withColumn("shard", F.pmod(F.col("nth") + F.col("part"), F.lit(shards)))
        .withColumn("wanted", F.when(F.col("source_size") > 0, F.col("words") * F.col("target") / F.col("source_size")).otherwise(0.0))
    )

    def quotas(held: pd.DataFrame) -> pd.DataFrame:
        limits = (MOST * held["words"] // block_words).astype(int).tolist()
        got = apportion(held["wanted"].tolist(), limits, round(held["wanted"].sum() / block_words))
        return pd.DataFrame({"nth": held["nth"], "part": held["part"], "words": held["words"], "take": [g * block_words for g in got]})

    quota = amounts.select("shard", "nth", "part", "words", "wanted").groupBy("shard").applyInPandas(
        quotas, "nth int, part int, words long, take long"
    )
    seeded = Window.partitionBy("nth", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rest = F.least(F.greatest(F.col("take") % F.col("words") - (F.col("upto") - F.col("size")), F.lit(0)), F.col("size"))
    return (
        placed.withColumn("upto", F.sum("size").over(seeded)).join(quota, ["nth", "part"])
        .withColumn("rounds", F.when(F.col("words") > 0, F.floor(F.col("take") / F.col("words"))).otherwise(0).cast("int"))
        .withColumn("taken", F.when(F.col("words") > 0, F.col("rounds") * F.col("size") + rest).otherwise(0).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "nth", "part", "parts", "place", "rounds")
    )


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7, **plan
) -> DataFrame:
    """``docs`` as the mix takes them: a row for each time that a whole document is taken.

    The document at the end of a part's last block comes in whole if the mix takes at least half
    of it. Documents without words leave. The columns stay as they are. Only the place where each
    part ends is joined to the documents, so their texts aren't shuffled.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "mix-ends")
    planned = plan_mix(docs, id_col, text_col, source_col, seed=seed, **plan)
    more = F.col("taken") - F.col("rounds") * F.col("size")
    planned.groupBy("source", "part", "parts", "rounds").agg(
        F.max(F.when((more > 0) & (2 * more >= F.col("size")), F.col("place"))).alias("last")
    ).write.parquet(path)
    ends = spark.read.parquet(path).select(*(F.col(c).alias(f"_{c}") for c in ("source", "part", "parts", "rounds", "last")))
    parts = ends.groupBy("_source").agg(F.first("_parts").alias("_n")).withColumnRenamed("_source", "_name")
    source = F.col(source_col).cast("string")
    part, key = _place(F.col("_n"), seed, id_col, source_col)
    times = F.col("_rounds") + F.when(key <= F.col("_last"), 1).otherwise(0)
    return (
        docs.join(F.broadcast(parts), source.eqNullSafe(F.col("_name")))
        .withColumn("_at", part)
        .join(ends, source.eqNullSafe(F.col("_source")) & (F.col("_at") == F.col("_part")))
        .filter(word_count(F.col(text_col)) > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), times)))
        .filter("_copy > 0")
        .select(*(docs[c] for c in docs.columns))
    )

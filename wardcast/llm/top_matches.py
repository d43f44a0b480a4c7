"""The vectors with the highest inner products to each query vector, found exactly.

An inner product is a sum over parts of the vectors, and each part is kept as a list of its own,
in chunks. Three phases keep most sums from being formed:

1. Each chunk of each part names its best entries for a query. The true scores of the best of them
   give a cutoff: as many vectors as are asked for reach it.
2. Whatever reaches the cutoff has at least an even share of it in one of the parts. The chunks
   name all such entries.
3. What their other parts add is looked up for these entries alone, and the best stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.session import run_folder

PARTS = 2  # more parts mean a lower share of the cutoff, and more entries that reach it
CHUNK = 1 << 19  # numbers in a chunk of vectors
QUERIES = 1 << 17  # numbers in a block of queries
STRIP = 128  # queries at once
ENTRY = "query long, part int, id long, score double"


def _matrix(rows: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    numbers = np.asarray(rows.flatten(), np.float64)
    return numbers.reshape(len(rows), -1) if len(numbers) else np.zeros((len(rows), 0))


def _entries(units: DataFrame, best: int | None) -> DataFrame:
    """Scores of the vectors of each unit for its queries: the ``best`` ones, or those that reach
    the queries' cutoffs in one of ``PARTS`` even shares."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = batch["part"][i].as_py()
                queries, held = batch["queries"][i].values, batch["held"][i].values
                asked, ids = np.asarray(queries.field("id")), np.asarray(held.field("id"))
                least = np.asarray(queries.field("cutoff").fill_null(-np.inf), np.float64)
                q, v = _matrix(queries.field("v")), _matrix(held.field("v")).T
                for at in range(0, len(q), STRIP):
                    scores = q[at : at + STRIP] @ v
                    if best is None:
                        who, which = np.nonzero(PARTS * scores >= least[at : at + STRIP, None])
                    else:
                        n = min(best, len(ids))
                        which = np.argpartition(-scores, n - 1, axis=1)[:, :n].ravel()
                        who = np.repeat(np.arange(len(scores)), n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asked[at + who]), pa.array(np.full(len(who), part, np.int32)), pa.array(ids[which]), pa.array(scores[who, which])],
                        names=["query", "part", "id", "score"],
                    )

    return units.select("part", "queries", "held").mapInArrow(scored, ENTRY)


def _in_blocks(rows: DataFrame, width: int, block: Column, name: str) -> DataFrame:
    """One row for each part of the vectors and each ``block``, with the rows' pieces as a list."""
    size = max(1, -(-width // PARTS))
    pieces = F.array(*[F.struct(F.lit(i).alias("part"), F.slice("v", i * size + 1, size).alias("v")) for i in range(PARTS)])
    cutoff = F.col("cutoff").cast("double") if "cutoff" in rows.columns else F.lit(None).cast("double")
    cut = rows.select("id", cutoff.alias("cutoff"), block.alias("block"), F.inline(pieces))
    return cut.groupBy("part", "block").agg(F.collect_list(F.struct("id", "cutoff", "v")).alias(name))


def _best(rows: DataFrame, keys: list[str], n: int, ties: str = "id") -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), ties)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """``query_id, rank, id, score``: for each row that ``is_query`` holds for, the ``k`` other rows
    with the highest inner products, ties to the smaller id.

    ``vector_col`` is an ``array<bigint>``; scores are exact below 2**53. Rows without an id or
    vector, or with a missing component, take no part, and a shorter vector counts as ending in
    zeros. A repeated row is one candidate. Equal vectors are compared once, however many there are.

    All pairs of a query and a vector are scored in part, in blocks of bounded size, as an exact
    search needs; only entries that may be among the best leave a block.
    """
    spark = vectors.sparkSession
    root = run_folder(spark, "top-matches")
    v = F.col(vector_col).cast("array<bigint>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = rows.filter(F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull()))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))))

    # Of equal vectors only the k + 1 smallest ids can be among anyone's best; the smallest stands for all.
    few = rows.withColumn("place", F.dense_rank().over(Window.partitionBy("v").orderBy("id"))).filter(F.col("place") <= k + 1)
    few.groupBy("v").agg(F.array_sort(F.collect_set("id")).alias("ids")).select(F.get("ids", F.lit(0)).alias("id"), "ids", "v").write.parquet(f"{root}/distinct")
    distinct = spark.read.parquet(f"{root}/distinct")
    asked = rows.filter("asked").select(F.col("id").alias("query_id"), "v").join(distinct.select(F.col("id").alias("query"), "v"), "v")
    asked.select("query_id", "query").distinct().write.parquet(f"{root}/asked")
    asked = spark.read.parquet(f"{root}/asked")
    queries = distinct.join(asked.select(F.col("query").alias("id")).distinct(), "id", "left_semi").select("id", "v")

    n_queries, n_vectors = queries.count(), distinct.count()
    n_blocks = max(1, -(-n_queries * max(1, width) // QUERIES))
    n_chunks = max(1, -(-n_vectors * max(1, width) // CHUNK))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    _in_blocks(distinct, width, deal(n_chunks), "held").repartition(n_chunks * PARTS, "part", "block").write.parquet(f"{root}/chunks")
    chunks = spark.read.parquet(f"{root}/chunks")
    meet = chunks.select("part", "held", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"))

    def units(some: DataFrame) -> DataFrame:
        return meet.join(_in_blocks(some, width, deal(n_blocks), "queries"), ["part", "block"])

    def whole(pairs: DataFrame) -> DataFrame:
        """The full scores of pairs of ``query, id``."""
        met = pairs.join(distinct.select("id", "v"), "id").join(queries.select(F.col("id").alias("query"), F.col("v").alias("q")), "query")
        products = F.zip_with("q", "v", lambda a, b: a * b)
        return met.withColumn("score", F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b)).drop("q", "v")

    first = _best(_entries(units(queries), k + 1), ["query", "part"], k + 1).select("query", "id").distinct()
    cutoffs = _best(whole(first), ["query"], k + 1).groupBy("query").agg(
        F.when(F.count("*") > k, F.min("score")).alias("cutoff")
    )
    cut = queries.join(cutoffs.withColumnRenamed("query", "id"), "id")
    seen = _entries(units(cut), None).groupBy("query", "id").agg(F.sum("score").alias("known"), F.count("*").alias("parts"))
    seen.write.parquet(f"{root}/seen")
    seen = spark.read.parquet(f"{root}/seen")
    known = seen.filter(F.col("parts") == PARTS).select("query", "id", F.col("known").cast("long").alias("score"))
    scores = known.unionByName(whole(seen.filter(F.col("parts") < PARTS).select("query", "id")))
    best = _best(scores, ["query"], k + 1).join(distinct.select("id", "ids"), "id")
    best = _best(best.select("query", "score", F.explode("ids").alias("id")), ["query"], k + 1)
    found = asked.join(best.drop("rank"), "query").filter(F.col("id") != F.col("query_id"))
    return _best(found, ["query_id"], k).select("query_id", "rank", "id", "score")

"""Groups of documents whose word shingles overlap almost entirely.

Every distinct set of shingles has a sketch: its k smallest hashes under one hash function. Lists
of the documents that retained the same neighbouring values lead to the overlaps. The bottom of the
union of two sketches estimates their similarity, and the full sets confirm it.

One retained value is often shared by chance, two neighbouring ones hardly ever. Yet similar sets
always share some such pairs: each value that only one of the sets has parts two pairs at most. They
share several, so each document's most frequent ones can be left out, and a passage that many
documents quote drops out with them. In each list the documents are first compared with one of them, the pivot. What
that joins needs no more pairs, so a group of near copies costs one comparison per copy. Rounds with
new pivots go on while they link much. Only documents that are still in different groups are then
compared with each other, all of them. Lists with the same largest group are compared as one, since a
document that is just too different from a group of near copies shares many lists with each of them.
The documents meet in blocks of bounded size, so that sets are sent to a block and not pairs.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wardcast.llm.words import shingles, split_words
from wardcast.session import run_folder

K = 64
BLOCK_HASHES, BLOCK_MEMBERS = 1 << 21, 8000  # about as much of either side meets in one block
PIVOTS = 5  # members of a group that others are compared with at a time


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)]).astype(np.int64)))


def shingle_sets(text: Column, size: int) -> Column:
    """The distinct runs of ``size`` words as sorted hashes; A-Z count as a-z."""

    @F.arrow_udf("array<long>")
    def full(texts: pa.Array) -> pa.Array:
        w = split_words(texts)
        return _lists([shingles(w.hashes[i:j], size) for i, j in zip(w.rows, w.rows[1:])])

    return full(text)


def sketches(text: Column, size: int, k: int = K) -> Column:
    """``struct<n, digest, sketch>``: set size, a digest of the full set, and its k smallest hashes."""

    @F.arrow_udf("struct<n: long, digest: binary, sketch: array<long>>")
    def small(texts: pa.Array) -> pa.Array:
        w = split_words(texts)
        sets = [shingles(w.hashes[i:j], size) for i, j in zip(w.rows, w.rows[1:])]
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), _lists([s[:k] for s in sets])],
            ["n", "digest", "sketch"],
        )

    return small(text)


def least_overlap(k: int, percent: int) -> int:
    """Retained values that two sketches of similar sets share, all but about once in a billion
    pairs that lie exactly at the threshold."""
    p = percent / 100
    return max(1, math.floor(k * p - 6 * math.sqrt(k * p * (1 - p))))


def run_length(percent: int) -> int:
    """How many neighbouring values make a list: two where similar sets always share two in a row."""
    return 2 if percent >= 67 else 1


def least_runs(k: int, percent: int, length: int) -> int:
    """Runs of ``length`` retained values that two sketches of similar sets share, all but once in a
    billion pairs that lie exactly at the threshold."""
    p = percent / 100
    odds = np.zeros((length + 1, k + 1))  # by common values in a row so far, and runs so far
    odds[0, 0] = 1
    for _ in range(k):
        after = np.zeros_like(odds)
        after[0] = (1 - p) * odds.sum(axis=0)
        after[1:length] = p * odds[: length - 1]
        after[length, 1:] = p * (odds[length - 1] + odds[length])[:-1]
        odds = after
    return max(1, int(np.argmax(np.cumsum(odds.sum(axis=0)) > 1e-9)))


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id, label`` for both ends of ``links`` (``a, b``): the smallest id that links lead to.

    Labels spread over links and over labels of labels until none changes. Each round is written
    below ``folder``, so a lost executor costs a round at most.
    """
    spark = links.sparkSession
    links.select("a", "b").union(links.select("b", "a")).write.parquet(f"{folder}/links")
    ends = spark.read.parquet(f"{folder}/links")
    ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select(
        "id", F.least("id", "b").alias("label"), F.col("id").alias("before")
    ).write.parquet(f"{folder}/labels-0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{folder}/labels-{step}").select("id", "label")
        if step and spark.read.parquet(f"{folder}/labels-{step}").filter("label < before").isEmpty():
            return labels
        step += 1
        far = labels.select(F.col("id").alias("via"), F.col("label").alias("reached"))
        none = F.lit(None).cast("long").alias("before")
        (
            labels.select("id", "label", F.col("label").alias("before"))
            .union(ends.join(far, F.col("b") == F.col("via")).select("a", "reached", none))
            .union(labels.join(far, F.col("label") == F.col("via")).select("id", "reached", none))
            .groupBy("id").agg(F.min("label").alias("label"), F.max("before").alias("before"))
            .write.parquet(f"{folder}/labels-{step}")
        )


def links_in_block(rows: pa.Table, percent: int, k: int) -> pa.Table:
    """Pairs of nodes (``a, b``) that are similar enough and still in different groups.

    ``rows`` has ``main, node, label, outside, first, second, full``. Under each ``main``, the nodes
    outside that group that are ``first`` are compared with all that are ``second``. The union of two
    sketches, the k smallest values of the sets, gives an estimate; the pairs that it leaves possible
    are compared in full.
    """
    rows = rows.sort_by("main")
    least = least_overlap(k, percent)
    full = rows["full"].combine_chunks()
    starts, ends = full.offsets.to_numpy()[:-1], full.offsets.to_numpy()[1:]
    codes = np.unique(full.values.to_numpy(), return_inverse=True)[1]
    absent = codes.max(initial=-1) + 1
    nth = np.arange(k)
    at = starts[:, None] + nth
    inside = at < ends[:, None]
    sketch = np.where(inside, codes[np.where(inside, at, 0)], absent)
    held = inside.sum(axis=1)

    main, nodes, labels = (rows[c].to_numpy() for c in ("main", "node", "label"))
    outside, first, second = (rows[c].to_numpy() for c in ("outside", "first", "second"))
    length = ends - starts
    place = np.full(absent + 1, k)
    member = np.zeros(absent + 1, bool)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for one in np.flatnonzero(outside & first):
        i, j = np.searchsorted(main, main[one]), np.searchsorted(main, main[one], side="right")
        small, large = np.minimum(length[i:j], length[one]), np.maximum(length[i:j], length[one])
        once = ~outside[i:j] | (nodes[i:j] > nodes[one])
        others = i + np.flatnonzero(second[i:j] & once & (labels[i:j] != labels[one]) & (100 * small >= percent * large))
        own = codes[starts[one] : ends[one]]
        place[own[:k]] = nth[: held[one]]
        theirs = place[sketch[others]]
        place[own[:k]] = k
        both = theirs < k
        before = np.cumsum(both, axis=1) - both
        common = (both & (theirs + nth - before < k)).sum(axis=1)  # within the k smallest of the union
        of = np.minimum(k, held[one] + held[others] - both.sum(axis=1))
        others = others[np.where(of < k, 100 * common >= percent * of, common >= least)]
        if not len(others):
            continue
        member[own] = True
        sizes = ends[others] - starts[others]
        bounds = np.cumsum(sizes) - sizes
        shared = np.add.reduceat(member[codes[np.repeat(starts[others] - bounds, sizes) + np.arange(sizes.sum())]], bounds, dtype=np.int64)
        member[own] = False
        others = others[100 * shared >= percent * (len(own) + sizes - shared)]
        found.append((np.full(len(others), nodes[one]), nodes[others]))
    return pa.table({c: pa.array(np.concatenate([np.zeros(0, np.int64), *(f[x] for f in found)])) for x, c in enumerate("ab")})


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80, k: int = K
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when ``100 * shared shingles >= percent * all shingles`` of the two.
    ``component_id`` is the smallest id that links lead to. Texts without words are linked with
    nothing. A row without an id is linked with nothing either: it has no component and is kept.
    Rows that repeat an id share its component and are all kept or all dropped.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(rows.select("doc_id", sketches(F.col("text"), shingle, k).alias("s")).select("doc_id", "s.*"), "sketches")

    # Equal sets are one node, named by its smallest id.
    linked = sets.filter("n > 0 and doc_id is not null")
    names = stored(linked.groupBy("digest").agg(F.min("doc_id").alias("node")), "names")
    nodes = stored(
        linked.join(names.withColumnRenamed("digest", "d"), (F.col("digest") == F.col("d")) & (F.col("doc_id") == F.col("node")))
        .select("node", "n", "sketch").dropDuplicates(["node", "n"]),
        "nodes",
    )

    least = least_overlap(k, percent)
    length = run_length(percent)
    held = F.size("sketch") - length + 1
    runs = F.transform(F.sequence(F.lit(1), held), lambda i: F.xxhash64(F.slice("sketch", i, length)))
    values = nodes.withColumn("held", held).filter("held > 0").select("node", "n", "held", F.explode(runs).alias("value"))
    shared = stored(values.groupBy("value").agg(F.count("*").alias("often")).filter("often > 1"), "shared")
    by_node = Window.partitionBy("node", "n")
    # A value that only one of two sets has parts at most ``length`` of their common runs.
    always = F.ceil(F.col("n") * (100 - length * (100 - percent)) / 100) - length + 1
    needed = F.greatest(F.lit(1), F.least(F.lit(least_runs(k, percent, length)), always))
    own = F.col("held") - F.count("*").over(by_node)  # runs that no other node has: the rarest
    index = stored(
        values.join(shared, "value")
        .withColumn("nth", F.row_number().over(by_node.orderBy("often", "value")) + own)
        .filter(F.col("nth") <= F.col("held") - needed + 1)
        .select("value", "node", "n"),
        "index",
    )

    suspects = index.select(F.col("node").alias("suspect")).distinct()
    full = stored(
        rows.join(suspects, F.col("doc_id") == F.col("suspect"), "left_semi").dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("node"), shingle_sets(F.col("text"), shingle).alias("full")),
        "sets",
    )

    def estimated(pairs: DataFrame) -> DataFrame:
        """Pairs whose sketches leave the similarity possible, and how alike these are."""
        side = lambda c: nodes.select(F.col("node").alias(c), F.col("sketch").alias(f"{c}_sketch"))
        union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, k)
        common = F.size(F.array_intersect("union", F.array_intersect("a_sketch", "b_sketch")))
        return (
            pairs.join(side("a"), "a").join(side("b"), "b").withColumn("union", union)
            .select("a", "b", common.alias("common"), F.size("union").alias("of"))
            .filter(F.when(F.col("of") < k, 100 * F.col("common") >= percent * F.col("of")).otherwise(F.col("common") >= least))
            .select("a", "b", (F.col("common") / F.col("of")).alias("alike"))
        )

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda c: full.join(pairs.select(F.col(c).alias("node")), "node", "left_semi").select(F.col("node").alias(c), F.col("full").alias(f"{c}_full"))
        both = F.size(F.array_intersect("a_full", "b_full"))
        return (
            pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", both.alias("both"), (F.size("a_full") + F.size("b_full") - both).alias("all"))
            .filter(100 * F.col("both") >= percent * F.col("all")).select("a", "b")
        )

    # Lists with several groups: all outside the largest group against a few of its members, the
    # pivots, while that links much. At first every node is a group, so each list has one pivot.
    best = Window.partitionBy("a").orderBy(F.desc("alike"), "b")
    grouped, links = index.withColumn("label", F.col("node")), None
    for turn in itertools.count():
        masks = [F.lit(random.Random(f"{turn} {i}").getrandbits(62)) for i in range(PIVOTS)]
        smallest = F.array(*(F.min(F.col("node").bitwiseXOR(m)).bitwiseXOR(m) for m in masks))
        lists = stored(
            grouped.groupBy("value", "label").agg(F.count("*").alias("members"), smallest.alias("pivots"))
            .groupBy("value").agg(F.max(F.struct("members", "label", "pivots")).alias("most"), F.count("*").alias("groups"))
            .filter("groups > 1").select("value", F.col("most.label").alias("main"), "most.pivots"),
            f"lists-{turn}",
        )
        if links and 5 * new.count() <= likely.count():
            break
        pairs = (
            grouped.join(lists, "value").filter("label != main").select(F.col("node").alias("a"), F.explode(F.array_distinct("pivots")).alias("b"))
            .groupBy("a", "b").agg(F.count("*").alias("alike"))
            .withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= PIVOTS).select("a", "b")
        )
        likely = stored(estimated(pairs).withColumn("nth", F.row_number().over(best)).filter("nth = 1").select("a", "b"), f"likely-{turn}")
        new = stored(confirmed(likely), f"links-{turn}")
        links = links.union(new) if links else new
        labels = components(links, f"{root}/groups-{turn}")
        grouped = stored(
            index.join(labels.withColumnRenamed("id", "node"), "node", "left").withColumn("label", F.coalesce("label", "node")),
            f"grouped-{turn}",
        )

    # Then all pairs that are still in two groups: the nodes outside a list's largest group against
    # each other and against that group. A node meets a group once, however many lists they share.
    outside = stored(
        grouped.join(lists.select("value", "main"), "value").filter("label != main").select("main", "node", "label", "n").distinct(), "outside"
    )
    inside = grouped.join(outside.select(F.col("main").alias("label")).distinct(), "label", "left_semi")
    meeting = stored(
        outside.withColumn("outside", F.lit(True))
        .union(inside.select(F.col("label").alias("main"), "node", "label", "n", F.lit(False)).distinct()),
        "meeting",
    )
    parts = lambda side: F.ceil(F.greatest(F.sum(F.when(side, F.col("n"))) / BLOCK_HASHES, F.count_if(side) / BLOCK_MEMBERS)).cast("int")
    sizes = stored(
        meeting.groupBy("main").agg(parts(F.col("outside")).alias("rows"), parts(F.lit(True)).alias("columns"), F.sum("n").alias("hashes")), "sizes"
    )
    # A large group has blocks of its own; small ones share blocks.
    alone = F.col("columns") > 1
    short = sizes.filter(~alone).agg(F.sum("hashes")).first()[0] or 0
    placed = meeting.join(sizes, "main").withColumns({
        "row": F.when(F.col("outside"), F.pmod(F.xxhash64("node"), "rows")).cast("int"), "column": F.pmod(F.xxhash64("node", F.lit(1)), "columns").cast("int"),
    })
    name = F.when(alone, F.col("main")).otherwise(F.pmod(F.xxhash64("main"), F.lit(short // BLOCK_HASHES + 1)))
    span = lambda c: F.sequence(F.lit(0), F.col(c) - 1)
    across = F.when(F.col("outside"), F.transform(span("columns"), lambda c: F.struct(F.col("row").alias("r"), c.alias("c"))))
    down = F.transform(span("rows"), lambda r: F.struct(r.alias("r"), F.col("column").alias("c")))
    needed = stored(
        placed.select("*", F.explode(F.array_union(F.coalesce(across, F.array().cast("array<struct<r: int, c: int>>")), down)).alias("at")).select(
            F.struct(alone, name, "at").alias("block"), "main", "node", "label", "outside",
            F.coalesce(F.col("row") == F.col("at.r"), F.lit(False)).alias("first"), (F.col("column") == F.col("at.c")).alias("second"),
        ),
        "needed",
    )
    other_links = needed.join(full, "node").groupBy("block").applyInArrow(lambda rows: links_in_block(rows, percent, k), "a long, b long")
    links = links.union(stored(other_links, "other-links"))
    labels = components(links, f"{root}/all")

    found = names.join(labels.withColumnRenamed("id", "node"), "node", "left").select(
        "digest", F.coalesce("label", "node").alias("component")
    )
    # A text without words has a digest too, but no name.
    component = F.coalesce("component", "doc_id")
    return sets.join(found, "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id."""
    gone = near_duplicates(docs, id_col, text_col, **options).filter("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, F.col(id_col) == F.col("_gone"), "left_anti")

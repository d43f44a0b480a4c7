"""Merkle manifest of a table: one root digest for all rows, and a proof for each row.

Rows are leaves of one tree for each group, and the groups' roots are leaves of a last tree. A
node is the SHA-256 of its children's hex digests; two consecutive nodes share a parent, and a last
node without a neighbour has one of its own.

Proofs grow by pointer jumping. Each node first holds the step to its parent: the sibling's digest
and its side. Joining the nodes with the ones their steps lead to doubles the distance, so a tree
of 2**d leaves takes about log2(d) joins until every leaf holds its way to the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast.session import run_folder

HEIGHT = 8  # levels hashed at once: 256 neighbours meet in one row
SHIFT = 33  # monotonically_increasing_id keeps the partition above these bits


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: of each value its UTF-8 byte count, a colon and the value, or ``-`` if missing."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` has by ``proof``: equal to the manifest's if the row is unchanged."""

    def step(digest: Column, sibling: Column) -> Column:
        other = F.lower(F.hex(F.substring(sibling, 2, 32)))
        left = F.hex(F.substring(sibling, 1, 1)) == "00"
        return F.sha2(
            F.when(F.length(sibling) == 0, digest).when(left, F.concat(other, digest)).otherwise(F.concat(digest, other)), 256
        )

    return F.aggregate(proof, leaf, step)


def proof_text(proof: Column) -> Column:
    """The hex digests of a proof's siblings, from the leaf to the root."""
    return F.array_join(F.transform(proof, lambda s: F.lower(F.hex(F.substring(s, 2, 32)))), "")


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _numbered(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Add ``pos``, the number of a row in its tree from 0, and ``depth``, the levels above the leaves.

    Rows are dealt out by ranges, so a large tree lies in many partitions; a row's number is its
    place in the partition and the count of the tree's rows in the partitions before.
    """
    by = ["tree", *order]
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    dealt = _stored(rows.sparkSession, dealt, path).withColumn("part", F.shiftright("at", SHIFT))
    counts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    total = F.sum("n").over(tree)
    starts = counts.select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.when(total > 1, F.length(F.bin(total - 1))).otherwise(0).alias("depth"),
    )
    return dealt.join(starts, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _parents(x: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.ceil(F.size(x) / 2).cast("int") - 1)
    return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(x, 2 * i), F.coalesce(F.get(x, 2 * i + 1), F.lit(""))), 256))


def _step(x: Column, i: Column) -> Column:
    """Side and digest of the sibling of node ``i``: nothing if it has none."""
    left = F.concat(F.lit(b"\0"), F.unhex(F.get(x, i - 1)))
    right = F.concat(F.lit(b"\1"), F.unhex(F.get(x, i + 1)))
    return F.when(i % 2 == 1, left).otherwise(F.coalesce(right, F.lit(b"")))


def _steps(x: Column) -> Column:
    return F.transform(x, lambda _, i: _step(x, i))


def _proofs(rows: DataFrame, order: Sequence[str], root: str) -> DataFrame:
    """``rows`` of ``tree, digest`` and any other columns, with ``proof`` and their tree's root, ``top``."""
    spark = rows.sparkSession
    carried = [c for c in rows.columns if c != "tree"]
    level = _numbered(rows, order, f"{root}/order").select("tree", "depth", "pos", F.struct(*carried).alias("row"))
    leaves, nodes, tops, base, deepest = None, [], [], 0, 0
    while leaves is None or base < deepest:
        groups = level.groupBy("tree", "depth", F.shiftright("pos", HEIGHT).alias("group")).agg(
            F.array_sort(F.collect_list(F.struct("pos", "row"))).alias("held")
        )
        groups = groups.withColumn("x0", F.transform("held", lambda h: h["row"]["digest"]))
        for i in range(HEIGHT):
            groups = groups.withColumn(f"x{i + 1}", _parents(F.col(f"x{i}")))
        groups = _stored(spark, groups, f"{root}/level-{base}")
        if leaves is None:
            deepest = groups.agg(F.max("depth")).first()[0] or 0
            steps = F.transform("held", lambda h, i: F.struct(h["pos"].alias("pos"), h["row"].alias("row"), _step(F.col("x0"), i).alias("step")))
            leaves = groups.select("tree", "depth", F.inline(steps))
        for i in range(0 if base else 1, HEIGHT):
            found = groups.filter(F.col("depth") > base + i).select("tree", "depth", "group", F.posexplode(_steps(F.col(f"x{i}"))).alias("k", "step"))
            pos = F.shiftleft("group", HEIGHT - i) + F.col("k")
            nodes.append(found.select("tree", "depth", F.lit(base + i).alias("level"), pos.alias("pos"), F.array("step").alias("proof")))
        ended = F.col("depth").between(base + 1 if base else 0, base + HEIGHT)
        heads = F.array(*[F.get(f"x{i}", F.lit(0)) for i in range(HEIGHT + 1)])
        tops.append(groups.filter(ended).select("tree", F.get(heads, F.col("depth") - base).alias("top")))
        level = groups.filter(F.col("depth") > base + HEIGHT).select(
            "tree", "depth", F.col("group").alias("pos"), F.struct(F.get(f"x{HEIGHT}", F.lit(0)).alias("digest")).alias("row")
        )
        base += HEIGHT

    proof = F.when(F.col("depth") > 0, F.array("step")).otherwise(F.array().cast("array<binary>"))
    leaves = leaves.select("tree", "depth", "pos", "row", proof.alias("proof"))
    above, reach = _union(nodes), 1
    while reach < deepest:
        above = _stored(spark, above, f"{root}/reach-{reach}")
        leaves = _jump(leaves, above.filter(F.col("level") == reach), reach, [])
        start = above.filter(F.col("level") % (2 * reach) == 0)
        above = _jump(start, above.withColumn("level", F.col("level") - reach), reach, ["level"])
        reach *= 2
    return leaves.join(_union(tops), "tree").select("tree", "row.*", "proof", "top")


def _union(parts: list[DataFrame]) -> DataFrame:
    first, *rest = parts
    for part in rest:
        first = first.unionAll(part)
    return first


def _jump(rows: DataFrame, above: DataFrame, reach: int, keys: list[str]) -> DataFrame:
    """Lengthen each proof by that of the node it leads to, ``reach`` levels up."""
    target = above.select("tree", *keys, F.col("pos").alias("to"), F.col("proof").alias("more"))
    joined = rows.withColumn("to", F.shiftright("pos", reach)).join(target, ["tree", *keys, "to"], "left")
    longer = F.concat("proof", F.coalesce("more", F.array().cast("array<binary>")))
    return joined.select(*[longer.alias(c) if c == "proof" else F.col(c) for c in rows.columns])


def manifest(
    rows: DataFrame, leaf: Column, group: Column, order: Column, carry: Sequence[Column] = ()
) -> DataFrame:
    """``leaf, subroot, root, proof`` of every row, after the columns of ``carry``.

    ``leaf`` is a row's hex digest (see ``leaf_digest``). Rows of a group ascend by ``order``, ties
    by digest; groups ascend bytewise by name. Missing values of both come first, and equal rows
    are leaves of their own. ``proof`` holds one entry for each level up to ``root``: empty without
    a sibling, else a byte for its side (0: left) and its digest. An empty table has no root.
    """
    spark = rows.sparkSession
    root = run_folder(spark, "manifest")
    name = group.cast("string")
    tree = F.coalesce(F.concat(F.lit("="), name), F.lit("-"))  # "-" sorts before "="
    own = F.struct(*[c.alias(f"c{i}") for i, c in enumerate(carry)], F.lit(0))
    leaves = _stored(spark, rows.select(tree.alias("tree"), leaf.alias("digest"), order.alias("place"), own.alias("own")), f"{root}/leaves")
    proofs = _stored(spark, _proofs(leaves, ["place", "digest"], f"{root}/groups"), f"{root}/proofs")
    groups = proofs.groupBy("tree").agg(F.first("top").alias("digest")).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name"))
    groups = _proofs(groups, ["name"], f"{root}/root").select(
        F.col("name").alias("tree"), F.col("proof").alias("more"), F.col("top").alias("root")
    )
    names = rows.select(*carry).columns
    return proofs.join(groups, "tree").select(
        *[F.col(f"own.c{i}").alias(n) for i, n in enumerate(names)],
        F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("proof", "more").alias("proof"),
    )

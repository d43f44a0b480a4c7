import hashlib

import pytest
from pyspark.sql import functions as F

from wardcast.llm import merkle

COLUMNS = ("doc_id", "text", "source")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def climb(nodes):
    """The root over ``nodes``, and for each the digests met on its way there."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            proofs[i] += nodes[k ^ 1] if k ^ 1 < len(nodes) else ""
        at = [k // 2 for k in at]
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], proofs


def brute_force(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb([x[2] for x in sorted(groups[g])]) for g in names}
    root, above = climb([tops[g][0] for g in names])
    return sorted(
        (x[2], tops[g][0], root, proof + more)
        for g, more in zip(names, above, strict=True)
        for x, proof in zip(sorted(groups[g]), tops[g][1], strict=True)
    )


def build(rows, carry=()):
    return merkle.manifest(rows, merkle.leaf_digest([F.col(c) for c in COLUMNS]), F.col("source"), F.col("doc_id"), carry)


def found(rows):
    return sorted(map(tuple, build(rows).select("leaf", "subroot", "root", merkle.proof_text(F.col("proof"))).collect()))


def test_odd_rows_equal_brute_force(odd_docs, no_docs):
    assert found(odd_docs) == brute_force(odd_docs.collect())
    assert found(no_docs) == []


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (257, 3, 1), (700, 256, 5)])
def test_trees_of_many_sizes_equal_brute_force(spark, sizes):
    rows = [(i * 7 + g, f"t{i}", f"s{g}") for g, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    assert found(docs) == brute_force(docs.collect())


def test_only_unchanged_rows_lead_to_the_root(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    rows = build(docs, [F.col("doc_id"), F.lit("x").alias("leaf_name")])
    assert rows.columns == ["doc_id", "leaf_name", "leaf", "subroot", "root", "proof"]
    other = F.when(F.col("doc_id") == 7, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    bad = rows.filter(merkle.fold(other, F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in bad] == [7]

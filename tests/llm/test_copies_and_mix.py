import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from wardcast.llm import exact_dedup, mixing


def groups(df):
    held = defaultdict(list)
    for r in df.collect():
        held[r.text or ""].append(r.doc_id)
    return held


def check_copies(docs, found):
    want = []
    for ids in groups(docs).values():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep) for i in ids]
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_copies_match_grouping_by_text(odd_docs):
    check_copies(odd_docs, exact_dedup.find_copies(odd_docs))


def test_texts_that_share_a_digest_stay_apart(odd_docs):
    check_copies(odd_docs, exact_dedup.find_copies(odd_docs, digest=lambda t: F.length(t) % 2))


def test_digest_is_of_the_text(odd_docs):
    row = exact_dedup.find_copies(odd_docs.filter("doc_id = 8")).first()
    assert bytes(row.digest) == hashlib.sha256(b"one").digest()


def test_drop_copies_keeps_one_row_of_each_text_and_all_columns(odd_docs, no_docs):
    left = exact_dedup.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    rows = left.collect()
    assert len(rows) == len(groups(odd_docs)) == len({r.text or "" for r in rows})
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_targets_stop_at_three_times_the_size():
    got = mixing.source_targets({"b": 100, "a": 10, None: 50, "c": 0})
    # a weighs 5 and stops at 30, c can give nothing; b and the missing name share 130 by 2 to 5.
    assert got["a"] == 30 and got["c"] == 0
    assert abs(got["b"] - 130 * 2 / 7) < 1e-9 and abs(got[None] - 130 * 5 / 7) < 1e-9
    assert mixing.source_targets({}) == {} and mixing.source_targets({"a": 0}) == {"a": 0}


def test_blocks_go_to_the_highest_quotients():
    def one_by_one(wanted, limits, blocks):
        held = [0] * len(wanted)
        for _ in range(blocks):
            open_ = [i for i in range(len(held)) if held[i] < limits[i]]
            if open_:
                held[max(open_, key=lambda i: (wanted[i] / (2 * held[i] + 1), -i))] += 1
        return held

    for wanted, limits in (([5.3, 2.1, 1.7], [99] * 3), ([50.1, 0.4, 3.3, 7.9], [20, 9, 9, 9]), ([1.01, 2.02, 3.03], [0, 1, 2])):
        for blocks in range(40):
            assert mixing.apportion(wanted, limits, blocks) == one_by_one(wanted, limits, blocks)
    assert mixing.apportion([0.0, 0.0], [3, 3], 2) == [0, 0]


def test_mix_comes_near_its_targets_and_repeats_exactly(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 6 == 0, "mid").alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 41).cast("int")).alias("text"),
    )
    plan = lambda: mixing.plan_mix(docs, part_words=9000).select("doc_id", "source", "size", "target", "taken")
    rows = plan().collect()
    assert set(rows) == set(plan().collect())
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == 3000 and len(target) == 3
    for s, t in target.items():
        assert abs(taken[s] - t) < 0.01 * t
    mixed = mixing.mix(docs, part_words=9000)
    assert mixed.columns == docs.columns
    for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect():
        assert abs(r.n - target[r.source]) < 0.03 * target[r.source]
    most = mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert most <= 3


def test_mix_of_odd_rows(odd_docs, no_docs):
    rows = mixing.plan_mix(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.taken == 0 for r in rows if r.size == 0)
    assert mixing.mix(odd_docs).columns == odd_docs.columns and mixing.mix(odd_docs).count() > 0
    assert mixing.plan_mix(no_docs).count() == mixing.mix(no_docs).count() == 0

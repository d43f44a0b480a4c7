import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from wardcast.llm import near_dedup


def brute_force(rows, size, percent):
    """Sets of word tuples compared pair by pair, and groups by walking the links."""
    sets = {}
    for i, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {(i, len(sets[i]), root(i), i == root(i)) for i in ids}


def edited_copies(seed, groups, copies, edits):
    """Made-up texts in groups: copies of an original with a few words changed, one shared passage."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = " ".join(rnd.choices(vocabulary, k=25))
    rows = []
    for _ in range(groups):
        original = rnd.choices(vocabulary, k=rnd.randint(20, 160))
        for _ in range(rnd.randint(1, copies)):
            words = [w if rnd.random() > edits else rnd.choice(vocabulary) for w in original]
            rows.append(" ".join(words) + (f"\n{passage}" if rnd.random() < 0.5 else ""))
    rnd.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("size", "edits"), [(2, 0.06), (5, 0.02)])
def test_groups_equal_brute_force(spark, size, edits):
    rows = edited_copies(size, 25, 30, edits)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in near_dedup.near_duplicates(docs, shingle=size).collect()}
    assert got == brute_force(rows, size, 80)


def test_texts_just_outside_a_large_group_are_not_paired_one_by_one(spark, tmp_path, monkeypatch):
    """Made-up texts: copies of one original with few words changed, and some with more."""
    rnd = random.Random(4)
    original = [f"w{i}" for i in range(120)]
    changed = lambda part: " ".join(w if rnd.random() > part else f"x{rnd.getrandbits(40)}" for w in original)
    texts = [changed(0.02) for _ in range(300)] + [changed(0.14) for _ in range(100)]
    rnd.shuffle(texts)
    rows = list(enumerate(texts))
    monkeypatch.setattr(near_dedup, "run_folder", lambda *_: str(tmp_path / "run"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_dedup.near_duplicates(docs, shingle=2).collect()} == brute_force(rows, 2, 80)
    tables = [spark.read.parquet(str(f)) for f in Path(tmp_path / "run").iterdir() if (f / "_SUCCESS").exists()]
    pairs = [t.count() for t in tables if {"a", "b"} <= set(t.columns)]
    assert pairs and max(pairs) < 10 * len(rows)


def test_odd_rows(odd_docs, no_docs):
    got = near_dedup.near_duplicates(odd_docs, shingle=2)
    assert got.count() == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    assert {tuple(r) for r in got.filter("doc_id is not null").collect()} == brute_force(list(texts.items()), 2, 80)
    assert {(r.component_id, r.kept) for r in got.filter("doc_id is null").collect()} == {(None, True)}
    left = near_dedup.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.filter("doc_id in (1, 2)").count() == 0
    assert near_dedup.near_duplicates(no_docs).count() == near_dedup.drop_near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark, tmp_path):
    chain = spark.range(60).select(((F.col("id") * 37) % 61).alias("a"), (((F.col("id") + 1) * 37) % 61).alias("b"))
    labels = near_dedup.components(chain, str(tmp_path)).collect()
    assert len(labels) == 61 and {r.label for r in labels} == {0}


@pytest.mark.parametrize("percent", [50, 67, 80, 95])
def test_similar_sets_share_the_stated_runs(percent):
    """However the values of one set lie between common ones, some runs stay whole."""
    length = near_dedup.run_length(percent)
    rnd = random.Random(percent)
    for union in range(2, 60):
        differing = union * (100 - percent) // 100
        for _ in range(20 if differing else 0):
            gone = set(rnd.sample(range(union), differing))
            whole = sum(gone.isdisjoint(range(i, i + length)) for i in range(union - length + 1))
            assert whole >= max(1, -(-(union * (100 - length * (100 - percent))) // 100) - length + 1)

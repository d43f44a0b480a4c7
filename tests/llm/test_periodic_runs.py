import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardcast.llm.periodic_runs import LEAST, TIMES, collapse_runs, find_runs, repair


def brute_force(words):
    """Every stretch of every period, smallest period first."""
    runs = {}
    for q in range(1, len(words) // TIMES + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(LEAST, TIMES * q):
                runs.setdefault((i, end + q), q)
            i = end + 1
    return sorted((s, e - s, q) for (s, e), q in runs.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_text(rnd):
    words = []
    for _ in range(rnd.randint(0, 5)):
        part = [rnd.choice("abcdefgh"[: rnd.randint(1, 8)]) for _ in range(rnd.randint(1, 40))]
        words += (part * rnd.choice([1, 1, 2, 4, 9]))[: rnd.randint(1, 200)]
    return words


def check(texts):
    hashes = np.array([ord(w) for t in texts for w in t], np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    got = find_runs(hashes, bounds)
    want = [(s + b, s + b + n, q) for t, b in zip(texts, bounds, strict=False) for s, n, q in brute_force(t)]
    assert list(zip(*map(np.ndarray.tolist, got), strict=True)) == want
    return len(want)


def test_runs_equal_brute_force():
    rnd = random.Random(5)
    assert sum(check([random_text(rnd) for _ in range(rnd.randint(1, 6))]) for _ in range(400)) > 500


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab", max_size=120), min_size=1, max_size=4))
def test_runs_of_two_words_equal_brute_force(texts):
    check(texts)


@pytest.mark.parametrize("n", [23, 24, 25, 3000])
def test_one_word_over_and_over(n):
    assert check(["a" * n, "a" * n]) == (2 if n >= LEAST else 0)


def test_rules_cover_each_stretch():
    ids = np.array([1, 2, 1, 2, 1, 2, 3, 1, 2, 3, 0], np.int32)
    grammar = repair(ids, np.array([0, 6]))
    whole = grammar.size[grammar.rule]
    assert {(p, n) for p, n in zip(grammar.place.tolist(), whole.tolist(), strict=True)} >= {(0, 6), (6, 5)}
    for rule, place, n in zip(grammar.rule, grammar.place, whole, strict=True):
        first = grammar.at[rule]
        assert ids[place : place + n].tolist() == ids[first : first + n].tolist()


def test_texts_lose_all_but_the_first_period(spark, odd_docs, no_docs):
    rnd = random.Random(6)
    texts = [rnd.choice([" ", "\n", " \t "]).join(random_text(rnd)) + rnd.choice(["", " "]) for _ in range(60)]
    texts += ["Äh äh " * 40, "a\x0b" * 30 + "\x1c", "x" * 300_000, "one two three " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    for text, found in docs.select("text", collapse_runs(docs.text)).collect():
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        want = brute_force(words) if len(words) < 3_000 else [(0, len(words), 3)] if words[0] == "one" else None
        assert found.n_words == len(words)
        if want is not None:
            assert [tuple(r) for r in found.runs] == want
            assert found.collapsed == collapsed(words, want)
    assert no_docs.select(collapse_runs(no_docs.text)).collect() == []

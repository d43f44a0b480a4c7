import random
import tracemalloc

import numpy as np
import pyarrow as pa

from wardcast.llm import repeats
from wardcast.llm.repeats import LENGTH, remove_repeats
from wardcast.llm.suffix_array import suffix_array


def brute_force(rows):
    """The rule read literally, over all passages of all texts."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - LENGTH + 1):
            s = data[k : k + LENGTH]
            first[s] = min(i, first.get(s, i))
    want = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - LENGTH + 1):
            if first[data[k : k + LENGTH]] < i:
                gone[k : k + LENGTH] = [True] * LENGTH
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[i] = (len(data), kept, sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)))
    return want


def test_suffix_array_equals_sorting():
    rnd = random.Random(2)
    for _ in range(3000):
        text = [rnd.randint(1, rnd.choice([1, 2, 3, 5])) for _ in range(rnd.randint(0, 30))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_anchors_do_not_depend_on_where_a_text_is_cut_into_pieces(monkeypatch):
    rnd = random.Random(5)
    texts = [bytes(rnd.choices(b"abc ", k=rnd.choice([0, 3, 49, 50, 51, 700]))) for _ in range(60)]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    whole = repeats.anchors_of(data, bounds)
    for size in (90, 97, 512):
        monkeypatch.setattr(repeats, "PIECE", size)
        for a, b in zip(whole, repeats.anchors_of(data, bounds), strict=True):
            assert np.array_equal(a, b)
    covered = [i for first, count in zip(whole[2], whole[3], strict=True) for i in range(first, first + count)]
    assert covered == [i + k for i, t in zip(bounds, texts) for k in range(len(t) - LENGTH + 1)]


def test_removed_bytes_equal_brute_force(spark):
    rnd = random.Random(3)
    letters = lambda n: "".join(rnd.choices("abcdé ", k=n))
    passages = [letters(n) for n in (49, 50, 51, 80, 200)] + ["ab" * 60]
    rows = [(i * 3 % 61, "".join(rnd.choice([letters(rnd.randint(0, 90)), rnd.choice(passages)]) for _ in range(rnd.randint(0, 6)))) for i in range(61)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in got} == brute_force(rows)
    assert sum(r.n_removed for r in got) > 2000


def test_comparing_takes_bounded_memory():
    rnd = np.random.default_rng(4)

    def batches():
        for i in range(60):
            n, ids = 1000, np.arange(i * 1000, i * 1000 + 1000)
            text = rnd.integers(32, 127, n * 100, dtype=np.uint8).tobytes()
            passages = pa.array([text[k : k + 100] for k in range(0, n * 100, 100)], pa.binary())
            columns = [pa.array(ids), pa.array(ids), passages, pa.array(ids), pa.array(ids + 1)]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "around", "passage", "owner", "last"])

    tracemalloc.start()
    try:
        # Every passage has one owner, who comes before the last document that holds it.
        assert sum(b.num_rows for b in repeats._compared(batches())) == 60_000
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_odd_rows(odd_docs, no_docs):
    got = remove_repeats(odd_docs).collect()
    assert len(got) == odd_docs.count()
    want = brute_force([(r.doc_id, r.text) for r in odd_docs.filter("doc_id is not null").collect()])
    for r in got:
        if r.doc_id is None:
            assert r.n_removed == 0
        else:
            assert (r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) == want[r.doc_id]
    assert remove_repeats(no_docs).count() == 0

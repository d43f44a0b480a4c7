import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wardcast.llm import quality, toxicity
from wardcast.llm.labels import training_fold

RND = random.Random(4)
WORDS = [f"{a}{b}{c}" for a in "ba ke li mo ru".split() for b in "na te si do pu".split() for c in ("", "ra", "lon", "mit")]


def prose(n, bad=()):
    """Made-up words; each of ``bad`` stands in somewhere."""
    words = RND.choices(WORDS, k=n)
    for b in bad:
        words.insert(RND.randrange(len(words)), b)
    return " ".join(words)


def labelled_rows(spark, make, n=500):
    rows = [(i, make(i % 2), i % 2) for i in range(n)]
    return (
        spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
        spark.createDataFrame([(i, y, y) for i, _, y in rows], "doc_id long, quality int, toxic int"),
    )


def accuracy_on_held_out(scores, labels, label, least):
    rows = scores.join(labels, "doc_id").filter(~training_fold()).select((F.col("score") >= least).cast("int"), label).collect()
    assert len(rows) > 100
    return np.mean([a == b for a, b in rows])


def test_quality_tells_shouting_and_repeats_from_prose(spark):
    def make(good):
        text = prose(RND.randint(20, 90))
        return text if good else RND.choice([text.upper(), " ".join(w + " " + w for w in text.split()), text.replace(" ", "*** ")])

    docs, labels = labelled_rows(spark, make)
    scores = quality.score_quality(docs, labels.filter(training_fold()))
    assert accuracy_on_held_out(scores, labels, "quality", 0.5) > 0.95


def test_toxicity_finds_one_insult_in_a_long_text(spark):
    docs, labels = labelled_rows(spark, lambda toxic: prose(RND.randint(5, 200), [RND.choice(["idiot", "moron"])] if toxic else []))
    scores = toxicity.score_toxicity(docs, labels.filter(training_fold()))
    assert accuracy_on_held_out(scores, labels, "toxic", 0.7) > 0.95


def test_every_word_lies_in_a_window():
    texts = ["", "one", " ".join(WORDS[:24]), " ".join(WORDS[:25]), " ".join(WORDS[:90])]
    x = toxicity.read(pa.array([*texts, None]))
    for i, t in enumerate([*texts, ""]):
        seen = {w for w in x.windows[x.rows[i] : x.rows[i + 1]].ravel() if w < len(x.words) - 1}
        assert len(seen) == len(t.split())
        assert x.rows[i + 1] > x.rows[i]


def test_slopes_match_differences():
    rnd = np.random.default_rng(1)
    reader = toxicity.Reader(np.arange(1, 6, dtype=np.uint64), np.ones(5))
    reader.p = {k: v.astype(float) for k, v in reader.p.items()}
    slots, chars, windows = np.array([0, 1, 2, 3, 4, 5]), rnd.normal(size=(6, toxicity.CHARS)), rnd.integers(0, 6, (3, toxicity.WINDOW))
    error, keep = np.array([0.5, -1.0, 2.0]), {}
    reader.logits(slots, chars, windows, keep)
    found = reader.slopes(slots, windows, error, keep)
    for name, values in reader.p.items():
        at = (1,) * values.ndim if values.shape != (1,) else (0,)
        before, both = values[at], []
        for step in (1e-2, -1e-2):
            values[at] = before + step
            both.append(reader.logits(slots, chars, windows) @ error)
        values[at] = before
        assert abs((both[0] - both[1]) / 2e-2 - found[name][at]) < 2e-3, name


def test_odd_rows_and_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1, 0), (3, 0, 1), (3, None, None), (8, 1, 1), (9, 0, 0), (4, 7, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        for some in (labels, labels.filter("doc_id = 0"), labels.filter("doc_id = 77")):
            rows = score(odd_docs, some).collect()
            assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert score(no_docs, labels).count() == 0
    kept = quality.keep_good(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.filter("doc_id is null").count() == 2

"""A quality score for documents from the words they use and the words around these.

Every word has a fixed sparse random vector. A word's own vector is that one plus the sum of its
neighbours' over the whole corpus, at unit length. A document is the mean of its words' vectors,
and a small two-layer network, trained on labelled documents, scores it. Words share a table of
fixed size by their hash, so the table doesn't grow with the vocabulary. Being in capitals and
repeating the word before count as words too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.labels import labelled
from wardcast.llm.words import split_words
from wardcast.session import run_folder

SLOTS, WIDTH = 8192, 64
CAPITALS, AGAIN = SLOTS - 1, SLOTS - 2
BLOCK = 512  # slots that are summed together
SLICE = 400  # documents looked at together


def _signs() -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs of each slot's random vector."""
    rnd = np.random.default_rng(5)
    return rnd.integers(0, WIDTH, (SLOTS, 2)), rnd.choice([-1.0, 1.0], (SLOTS, 2))


PLACES, SIGNS = _signs()


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all words, with marks behind the words they are about, and each text's first."""
    w = split_words(texts, split_classes=True)
    word = (w.hashes % np.uint64(SLOTS - 2)).astype(np.int64)
    capital = np.concatenate([[0], np.cumsum((w.data >= 65) & (w.data <= 90))])
    size = w.ends - w.starts
    shout = (size > 1) & (capital[w.ends] - capital[w.starts] == size)
    again = np.zeros(len(word), bool)
    again[1:] = w.hashes[1:] == w.hashes[:-1]
    again[w.rows[:-1][w.rows[:-1] < len(word)]] = False
    times = 1 + shout + again
    at = np.concatenate([[0], np.cumsum(times)])
    slots = np.repeat(word, times)
    slots[at[:-1][shout] + 1] = CAPITALS
    slots[at[1:][again] - 1] = AGAIN
    return slots, at[w.rows]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    for i in range(0, len(texts), SLICE):
        yield texts.slice(i, SLICE)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The table of word vectors, from the neighbours of every word of every document.

    Each task adds up its own documents; the sums of a block of slots then meet in one task, which
    adds them as they arrive.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for texts in _slices(batch.column(0)):
                slots, rows = _slots(texts)
                if len(slots) < 2:
                    continue
                inside = np.ones(len(slots) - 1, bool)  # pairs of neighbours in one text
                ends = rows[1:-1]
                inside[ends[(ends > 0) & (ends < len(slots))] - 1] = False
                left, right = slots[:-1][inside], slots[1:][inside]
                for a, b in ((left, right), (right, left)):
                    for k in range(2):
                        sums += np.bincount(a * WIDTH + PLACES[b, k], SIGNS[b, k], SLOTS * WIDTH)
        yield from _blocks(dict(enumerate(sums.reshape(-1, BLOCK * WIDTH))))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(values.as_buffer(), np.float32).astype(float)
        yield from _blocks(sums)

    schema = "block int, sums binary"
    parts = docs.select(F.col(text_col).cast("string")).mapInArrow(own, schema).repartition(SLOTS // BLOCK, "block").mapInArrow(merged, schema)
    table = np.zeros((SLOTS // BLOCK, BLOCK * WIDTH))
    for block, values in parts.collect():  # a table of fixed size
        table[block] = np.frombuffer(values, np.float32)
    table = table.reshape(SLOTS, WIDTH)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    for k in range(2):
        np.add.at(table, (np.arange(SLOTS), PLACES[:, k]), SIGNS[:, k])
    return table.astype(np.float32)


def _blocks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    values = [v.astype(np.float32).tobytes() for v in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(values, pa.binary())], ["block", "sums"])


def pooled(text: Column, vectors: np.ndarray) -> Column:
    """The mean word vector of each whole text as packed floats: zeros for a text without words."""

    @F.arrow_udf("binary")
    def mean(texts: pa.Array) -> pa.Array:
        found = []
        for some in _slices(texts):
            slots, rows = _slots(some)
            counts = np.diff(rows)
            means = np.zeros((len(some), WIDTH), np.float32)
            if len(slots):
                full = counts > 0
                means[full] = np.add.reduceat(vectors[slots], rows[:-1][full], axis=0) / counts[full, None]
            found += [m.tobytes() for m in means]
        return pa.array(found, pa.binary())

    return mean(text)


class Network(NamedTuple):
    """Two layers over standardised inputs, and the temperature that calibrates them."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.centre) / self.spread @ self.weights[0] + self.weights[1], 0)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return (self.hidden(x) @ self.weights[2] + self.weights[3])[:, 0] / self.temperature


def chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def _loss(y: np.ndarray, logits: np.ndarray, weight: np.ndarray) -> float:
    return float((np.logaddexp(0, np.where(y > 0, -logits, logits)) * weight).mean())


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, units: int = 32, steps: int = 1500, seed: int = 3) -> Network:
    """Train on four fifths of the rows; the rest sets the temperature."""
    rnd = np.random.default_rng(seed)
    order = rnd.permutation(len(y))
    kept, rest = order[len(y) // 5 :], order[: len(y) // 5]
    spread = x.std(0) + 1e-3
    net = Network(x.mean(0), spread, [
        rnd.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units), rnd.normal(0, units**-0.5, (units, 1)), np.zeros(1)
    ])
    first, second = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    for step in range(1, steps + 1):
        i = rnd.choice(kept, min(256, len(kept)))
        h = net.hidden(x[i])
        error = ((chance(net.logits(x[i])) - y[i]) * weight[i] / len(i))[:, None]
        back = error @ net.weights[2].T * (h > 0)
        slopes = [((x[i] - net.centre) / spread).T @ back, back.sum(0), h.T @ error, error.sum(0)]
        for w, g, a, b in zip(net.weights, slopes, first, second, strict=True):
            g = g + 1e-4 * w
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            w -= 0.003 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    if not len(rest):
        return net
    logits = net.logits(x[rest])
    return net._replace(temperature=min(np.geomspace(0.25, 8, 41), key=lambda t: _loss(y[rest], logits / t, weight[rest])))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality",
    most_labelled: int = 20_000, seed: int = 3,
) -> DataFrame:
    """``doc_id, score`` for every row: the chance that its label is 1, from its text alone.

    ``labels`` are the rows to learn from; of those, about ``most_labelled`` are used, half of each
    class where there are enough. Word vectors come from all documents. If the labels hold one
    class only, there is nothing to tell apart and every score is that class; without labels 0.5.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "quality-vectors")
    vectors = word_vectors(docs, text_col)
    docs.select(F.col(id_col).alias("doc_id"), pooled(F.col(text_col).cast("string"), vectors).alias("vector")).write.parquet(path)
    rows = spark.read.parquet(path)
    sample = labelled(rows, labels.withColumnRenamed(id_col, "doc_id"), label, most_labelled, seed).select("vector", "label").toPandas()
    y = sample["label"].to_numpy(float)
    if not 0 < y.sum() < len(y):
        return rows.select("doc_id", F.lit(float(y.mean()) if len(y) else 0.5).alias("score"))
    x = np.frombuffer(b"".join(sample["vector"]), np.float32).reshape(-1, WIDTH).astype(float)
    # Both classes weigh the same, however rare one is.
    net = fit(x, y, np.where(y > 0, len(y) / 2 / y.sum(), len(y) / 2 / (len(y) - y.sum())), seed=seed)

    @F.arrow_udf("double")
    def score(packed: pa.Array) -> pa.Array:
        return pa.array(chance(net.logits(np.frombuffer(b"".join(packed.to_pylist()), np.float32).reshape(-1, WIDTH).astype(float))))

    return rows.select("doc_id", score("vector").alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5, **options) -> DataFrame:
    """``docs`` without those that score below ``least``. Rows without an id stay: no score finds them."""
    poor = score_quality(docs, labels, id_col, text_col, **options).filter(F.col("score") < least).select(F.col("doc_id").alias("_poor"))
    return docs.join(poor, F.col(id_col) == F.col("_poor"), "left_anti")

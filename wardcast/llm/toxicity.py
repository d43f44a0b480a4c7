"""A toxicity score for documents from a small recurrent network over all their windows.

Each word enters with its odds of standing in a toxic text and with the mean of fixed random
vectors of its character pairs. Gated recurrent units read every window forwards and backwards, attention weighs the
words, and the most toxic window decides. The network is trained with numpy on windows of
labelled documents: all windows of clean ones, and those of toxic ones that stand out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.labels import labelled
from wardcast.llm.words import split_words

OWN, CHARS, UNITS = 8, 4, 8
WINDOW, STRIDE = 24, 12
FAMILIAR = 8  # different words that must follow a word in the labelled texts before it gets a vector
SLICE = 200  # documents looked at together
PAIRS = np.random.default_rng(9).normal(0, 1, (1 << 16, CHARS)).astype(np.float32)


class Inputs(NamedTuple):
    words: np.ndarray  # hashes; the last stands for the space beyond a short text
    chars: np.ndarray
    windows: np.ndarray  # word numbers, a row for each window
    rows: np.ndarray  # windows of text i: rows[i] to rows[i + 1]
    sizes: np.ndarray  # words of each text


def read(texts: pa.Array) -> Inputs:
    """All overlapping windows of whole texts. A short text is one window, filled up with nothing."""
    w = split_words(texts, split_classes=True)
    low = np.where((w.data >= 65) & (w.data <= 90), w.data + 32, w.data).astype(np.int32)
    pairs = np.zeros((len(low) + 1, CHARS))
    if len(low):
        np.cumsum(PAIRS[low * 256 + np.append(low[1:], 32)], axis=0, dtype=float, out=pairs[1:])
    inner = np.maximum(w.ends - 1, w.starts + 1)  # a word's pairs end inside it
    chars = (pairs[inner] - pairs[w.starts]) / (inner - w.starts)[:, None]
    nothing = len(w.hashes)
    size = np.diff(w.rows)
    count = np.maximum(1, -(-(size - WINDOW) // STRIDE) + 1)
    rows = np.concatenate([[0], np.cumsum(count)])
    nth = np.arange(rows[-1]) - np.repeat(rows[:-1], count)
    start = np.minimum(nth * STRIDE, np.repeat(np.maximum(size - WINDOW, 0), count))
    place = start[:, None] + np.arange(WINDOW)
    windows = np.where(place < np.repeat(size, count)[:, None], np.repeat(w.rows[:-1], count)[:, None] + place, nothing)
    return Inputs(np.append(w.hashes, np.uint64(0)), np.vstack([chars, np.zeros((1, CHARS))]).astype(np.float32), windows, rows, size)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Reader:
    """Parameters and passes of the network.

    A word of the vocabulary enters as its odds and as random numbers that tell it from others; any
    other word as zeros. These stay as they are, so the network can't learn rare words by heart.
    """

    def __init__(self, vocabulary: np.ndarray, odds: np.ndarray, seed: int = 3):
        """``vocabulary``: sorted hashes of words; ``odds``: of standing in a toxic text."""
        rnd = np.random.default_rng(seed)
        draw = lambda *s: rnd.normal(0, s[0] ** -0.5, s).astype(np.float32)
        self.vocabulary = vocabulary
        self.words = 0.1 * rnd.normal(0, 1, (len(vocabulary) + 1, OWN)).astype(np.float32)
        self.words[:-1, 0] = odds
        self.words[-1] = 0
        self.p = {"look": draw(2 * UNITS), "out": draw(2 * UNITS), "bias": np.zeros(1, np.float32)}
        for d in ("ahead", "back"):
            self.p |= {f"{d}_in": draw(OWN + CHARS, 3 * UNITS), f"{d}_own": draw(UNITS, 3 * UNITS), f"{d}_bias": np.zeros(3 * UNITS, np.float32)}

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The number of each word's vector."""
        at = np.searchsorted(self.vocabulary, words)
        known = at < len(self.vocabulary)
        known[known] = self.vocabulary[at[known]] == words[known]
        return np.where(known, at, len(self.vocabulary))

    def logits(self, slots: np.ndarray, chars: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A logit for each window. ``keep`` gets what ``slopes`` needs."""
        p, n = self.p, len(windows)
        x = np.hstack([self.words[slots], chars])
        states = np.empty((WINDOW, n, 2 * UNITS), np.float32)
        for d, order in (("ahead", range(WINDOW)), ("back", range(WINDOW - 1, -1, -1))):
            fed = x @ p[f"{d}_in"] + p[f"{d}_bias"]
            own, h = p[f"{d}_own"], np.zeros((n, UNITS), np.float32)
            side = slice(0, UNITS) if d == "ahead" else slice(UNITS, None)
            for t in order:
                now = fed[windows[:, t]]
                gates = sigmoid(now[:, : 2 * UNITS] + h @ own[:, : 2 * UNITS])
                update, reset = gates[:, :UNITS], gates[:, UNITS:]
                new = np.tanh(now[:, 2 * UNITS :] + (reset * h) @ own[:, 2 * UNITS :])
                if keep is not None:
                    keep[d, t] = h, update, reset, new
                h = h + update * (new - h)
                states[t, :, side] = h
        weight = states @ p["look"]
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnu->nu", weight, states)
        if keep is not None:
            keep |= {"x": x, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ p["out"] + p["bias"]

    def all_logits(self, slots: np.ndarray, chars: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """``logits`` of any number of windows, some thousand at a time."""
        found = []
        for i in range(0, len(windows), 4096):
            words, at = np.unique(windows[i : i + 4096], return_inverse=True)
            found.append(self.logits(slots[words], chars[words], at.reshape(-1, WINDOW)))
        return np.concatenate(found)

    def slopes(self, slots: np.ndarray, windows: np.ndarray, error: np.ndarray, keep: dict) -> dict[str, np.ndarray]:
        """Derivatives of the loss by every parameter; ``error`` holds those by the logits."""
        p, states, weight = self.p, keep["states"], keep["weight"]
        pooled = error[:, None] * p["out"]
        look = np.einsum("tnu,nu->tn", states, pooled)
        look = weight * (look - (weight * look).sum(0))
        by_state = weight[:, :, None] * pooled + look[:, :, None] * p["look"]
        found = {"out": keep["pooled"].T @ error, "bias": error.sum(keepdims=True), "look": np.einsum("tn,tnu->u", look, states)}
        for d, order in (("ahead", range(WINDOW - 1, -1, -1)), ("back", range(WINDOW))):
            own, by_own = p[f"{d}_own"], np.zeros_like(p[f"{d}_own"])
            by_fed = np.zeros((len(slots), 3 * UNITS), np.float32)
            side = slice(0, UNITS) if d == "ahead" else slice(UNITS, None)
            by_h = np.zeros((len(windows), UNITS), np.float32)
            for t in order:
                h, update, reset, new = keep[d, t]
                by_h = by_h + by_state[t, :, side]
                by_new = by_h * update * (1 - new * new)
                through = by_new @ own[:, 2 * UNITS :].T
                by_gates = np.hstack([by_h * (new - h) * update * (1 - update), through * h * reset * (1 - reset)])
                by_own[:, 2 * UNITS :] += (reset * h).T @ by_new
                by_own[:, : 2 * UNITS] += h.T @ by_gates
                by_h = by_h * (1 - update) + through * reset + by_gates @ own[:, : 2 * UNITS].T
                np.add.at(by_fed, windows[:, t], np.hstack([by_gates, by_new]))
            found |= {f"{d}_own": by_own, f"{d}_in": keep["x"].T @ by_fed, f"{d}_bias": by_fed.sum(0)}
        return found


class Model(NamedTuple):
    reader: Reader
    scale: float = 1.0
    shift: float = 0.0

    def worst(self, texts: pa.Array) -> np.ndarray:
        """The highest logit of each text's windows."""
        found = [np.zeros(0)]
        for i in range(0, len(texts), SLICE):
            x = read(texts.slice(i, SLICE))
            found.append(np.maximum.reduceat(self.reader.logits(self.reader.slots(x.words), x.chars, x.windows), x.rows[:-1]))
        return np.concatenate(found)

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.scale * self.worst(texts) + self.shift)


def fit(texts: pa.Array, y: np.ndarray, steps: int = 900, batch: int = 256, seed: int = 3) -> Model:
    """Train on whole labelled texts; a fifth of them only turns window logits into chances."""
    rnd = np.random.default_rng(seed)
    rest = rnd.random(len(y)) < 0.2
    if len(set(y[rest])) < 2 or len(set(y[~rest])) < 2:
        rest = np.zeros(len(y), bool)
    own, target = texts.filter(pa.array(~rest)), y[~rest]
    x = read(own)
    # A word counts once for each word that follows it, so copies of a text count once.
    document = np.repeat(np.arange(len(own)), np.diff(x.rows))
    distinct, number = np.unique(x.words, return_inverse=True)
    by_word = np.repeat(target, x.sizes)
    follows = np.unique((number[:-1] * len(distinct) + number[1:]) * 2 + by_word)
    seen = [np.bincount(follows[follows % 2 == c] // 2 // len(distinct), minlength=len(distinct)) for c in (0, 1)]
    familiar = (seen[0] + seen[1] >= FAMILIAR) & (distinct > 0)
    share = [c.sum() / len(follows) for c in seen]  # a word that was never seen gets odds of 0
    odds = np.log(seen[1] / share[1] + 6) - np.log(seen[0] / share[0] + 6)
    reader = Reader(distinct[familiar], odds[familiar], seed)
    slots = reader.slots(x.words)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in reader.p.items()}
    label = target[document].astype(np.float32)
    for step in range(1, steps + 1):
        if step % (steps // 6) == 1:
            # A toxic text has harmless windows too: learn from those that stand out, first by
            # their words' odds and later by the network.
            sign = odds[number][x.windows].max(1) if step < steps // 2 else reader.all_logits(slots, x.chars, x.windows)
            top = np.maximum.reduceat(sign, x.rows[:-1])[document]
            use = [np.flatnonzero(label == 0), np.flatnonzero((label > 0) & (sign >= top - 0.5 * np.abs(top)))]
        i = np.concatenate([rnd.choice(u, batch // 2) for u in use])  # as many of either kind
        words, at = np.unique(x.windows[i], return_inverse=True)
        at, keep = at.reshape(-1, WINDOW), {}
        error = sigmoid(reader.logits(slots[words], x.chars[words], at, keep)) - label[i]
        for k, g in reader.slopes(slots[words], at, (error / len(i)).astype(np.float32), keep).items():
            a, b = moments[k]
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            reader.p[k] -= (0.005 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    model = Model(reader)
    worst, seen_y = (model.worst(texts.filter(pa.array(rest))), y[rest]) if rest.any() else (model.worst(own), target)
    # A line turns window logits into chances. Its targets stay short of 0 and 1, by less the more
    # texts there are, so the line stays finite when the logits tell the classes apart.
    hits = seen_y.sum()
    goal = np.where(seen_y > 0, (hits + 1) / (hits + 2), 1 / (len(seen_y) - hits + 2))
    design, line = np.column_stack([worst, np.ones(len(worst))]), np.zeros(2)
    for _ in range(50):
        now = sigmoid(design @ line)
        bend = design.T @ (design * (now * (1 - now))[:, None]) + 1e-3 * np.eye(2)
        line += np.clip(np.linalg.solve(bend, design.T @ (goal - now) - 1e-3 * line), -1, 1)
    scale, shift = float(max(line[0], 0.05)), float(line[1])
    return Model(reader, scale, shift)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic",
    most_labelled: int = 2_000, seed: int = 3,
) -> DataFrame:
    """``doc_id, score`` for every row: the chance that its label is 1, from its text alone.

    ``labels`` are the rows to learn from; about ``most_labelled`` whole documents of them reach the
    driver, half of each class where there are enough. Every window of every document is scored.
    If the labels hold one class only, every score is that class; without labels 0.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    sample = labelled(rows, labels.withColumnRenamed(id_col, "doc_id"), label, most_labelled, seed).orderBy("doc_id").select("text", "label").toArrow()
    y = sample.column("label").to_numpy().astype(int)
    if not 0 < y.sum() < len(y):
        return rows.select("doc_id", F.lit(float(y.mean()) if len(y) else 0.0).alias("score"))
    model = fit(sample.column("text").combine_chunks(), y, seed=seed)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts).astype(float))

    return rows.select("doc_id", score("text").alias("score"))

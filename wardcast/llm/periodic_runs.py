"""Stretches of a text that repeat themselves word for word, found in a grammar of the text.

Re-Pair turns frequent pairs of neighbours into new symbols until one symbol stands for each
stretch. A run that lies across the middle of a symbol is sought once, in one place where the
symbol stands, and then holds wherever it stands. Every run lies across the middle of the smallest
symbol around it, so none is missed; the pieces that smaller symbols saw are merged into it.

All texts of a slice are worked on together, as numpy arrays.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.llm.words import BASE, scramble, slices, split_words

LEAST = 24  # words in a run
TIMES = 3  # periods in a run
SEED = LEAST // TIMES  # words: in a run, so many in a row are found again one period away
HALF = SEED // 2  # words beside a symbol's middle that are found again on the same side
AT_ONCE = 1 << 20
RUN = "struct<start: bigint, length: bigint, period: bigint>"


class Runs(NamedTuple):
    start: np.ndarray  # word numbers
    end: np.ndarray
    period: np.ndarray


def _neighbour_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` words in a row."""
    with np.errstate(over="ignore"):
        out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
        for i in range(n):
            out = out * np.uint64(BASE) + hashes[i : i + len(out)]
    return out


def _repeated(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches in which every word lies in ``SEED`` words that their text
    holds twice. Every run lies within one."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = _neighbour_hashes(hashes, SEED)
    whole = np.flatnonzero(text[: len(keys)] == text[SEED - 1 :]) if len(keys) else np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        keys = scramble(keys[whole] + text[whole].astype(np.uint64) * np.uint64(BASE))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    at = whole[twice]
    edges[at] += 1  # each position begins at most one such passage
    edges[at + SEED] -= 1
    inside = np.cumsum(edges[:-1]) > 0
    first = np.zeros(len(hashes) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.append(False, inside[:-1]))) if len(inside) else at
    ends = np.flatnonzero(inside & (first[1:] | ~np.append(inside[1:], False))) + 1 if len(inside) else at
    long = ends - starts >= LEAST
    return starts[long], ends[long]


def _names(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each k, numbers that are equal where the same 2**k words follow."""
    names, size = [ids], 1
    while 2 * size <= longest:
        last = names[-1].astype(np.int64)
        pairs = last[: max(0, len(last) - size)] * (int(last.max(initial=0)) + 1) + last[size:]
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        size *= 2
    return names


class Grammar(NamedTuple):
    at: np.ndarray  # of each rule: where it stands first, the length of its left part, and its own
    left: np.ndarray
    size: np.ndarray
    rule: np.ndarray  # of each place where a rule stands: the rule, and the place
    place: np.ndarray


def repair(ids: np.ndarray, starts: np.ndarray) -> Grammar:
    """Rules that turn the stretches beginning at ``starts`` into one symbol each.

    Each pass replaces, all at once, every pair that is more frequent than the pairs it overlaps.
    When no pair is left twice, neighbours are joined two by two.
    """
    symbol, place = ids.astype(np.int64), np.arange(len(ids))
    stretch = np.searchsorted(starts, place, "right")
    size, free, rules, places = np.ones(len(ids), np.int64), int(ids.max(initial=-1)) + 1, [], []
    n_rules, repeats = 0, True
    while len(joined := np.flatnonzero(stretch[1:] == stretch[:-1])):
        kinds, kind, count = np.unique(symbol[joined] * free + symbol[joined + 1], return_inverse=True, return_counts=True)
        repeats = repeats and count.max() > 1
        if repeats:
            rank = np.empty(len(kinds), np.int64)
            rank[np.lexsort((scramble(kinds.astype(np.uint64)), count))] = np.arange(1, len(kinds) + 1)
            rank[count == 1] = 0
            weight = np.zeros(len(symbol) + 1, np.int64)  # of the pair that begins one before
            weight[joined + 1] = rank[kind]
            new = np.flatnonzero(weight[1:] != weight[:-1]) + 1  # equal pairs in a row: one group
            group = np.searchsorted(new, np.arange(len(weight)), "right") - 1
            top = weight[new[:-1]]
            peak = np.append((top > weight[new[:-1] - 1]) & (top > weight[new[1:]]), False)
            chosen = np.flatnonzero((group >= 0) & peak[group] & ((np.arange(len(weight)) - new[group]) % 2 == 0) & (weight > 0)) - 1
        else:
            head = np.append(True, stretch[1:] != stretch[:-1])
            within = np.arange(len(symbol)) - np.maximum.accumulate(np.where(head, np.arange(len(symbol)), 0))
            chosen = joined[within[joined] % 2 == 0]
        _, first, rule = np.unique(kind[np.searchsorted(joined, chosen)], return_index=True, return_inverse=True)
        one = chosen[first]
        rules.append((place[one], size[one], size[one] + size[one + 1]))
        places.append((rule + n_rules, place[chosen]))
        size[chosen] += size[chosen + 1]
        symbol[chosen] = free + rule
        free += len(one)
        n_rules += len(one)
        stay = np.ones(len(symbol), bool)
        stay[chosen + 1] = False
        symbol, place, size, stretch = symbol[stay], place[stay], size[stay], stretch[stay]
        # Small numbers again, so that two of them fit into one.
        symbol = np.unique(symbol, return_inverse=True)[1]
        free = int(symbol.max()) + 1
    joint = [np.concatenate(x) for x in zip(*rules, strict=True)] if rules else [np.zeros(0, np.int64)] * 3
    return Grammar(*joint, *([np.concatenate(x) for x in zip(*places, strict=True)] if places else [np.zeros(0, np.int64)] * 2))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 0, 3: owners 0, 0, 2, 2, 2 and numbers 0, 1, 0, 1, 2."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _across(names: list[np.ndarray], low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, Runs]:
    """Runs across the ``middle`` of each stretch from ``low`` to ``high``, and the number of their
    stretch. A run that goes on outside is seen up to the stretch's end."""
    # In the longer half of a run, the words next to the middle are found again one period away.
    name = names[HALF.bit_length() - 1].astype(np.int64)
    n = len(names[0]) + 1
    keys = name * n + np.arange(len(name))
    order = np.argsort(keys)
    keys = keys[order]
    reach = (high - low) // TIMES
    found = []
    for side in (0, 1):
        here = middle if side else middle - HALF
        fits = np.flatnonzero((here >= low) & (here + HALF <= high))
        own, m = name[here[fits]] * n, here[fits]
        near, far = (m + 1, np.minimum(m + reach[fits], high[fits] - HALF)) if side else (np.maximum(m - reach[fits], low[fits]), m - 1)
        begin = np.searchsorted(keys, own + near)
        count = np.maximum(np.searchsorted(keys, own + far, "right") - begin, 0)
        cuts = np.searchsorted(np.cumsum(count), np.arange(AT_ONCE, count.sum() + AT_ONCE, AT_ONCE))
        for part in np.split(np.arange(len(fits)), np.unique(np.minimum(cuts + 1, len(fits)))):
            owner, k = _spread(count[part])
            owner = part[owner]
            period = np.abs(order[begin[owner] + k] - m[owner])
            who = fits[owner]
            right = middle[who] + (period if side else 0)
            start, end = right.copy(), right.copy()
            for step in range(len(names) - 1, -1, -1):
                size, same = 1 << step, names[step]
                ok = np.flatnonzero(end + size <= high[who])
                ok = ok[same[end[ok]] == same[end[ok] - period[ok]]]
                end[ok] += size
                ok = np.flatnonzero(start - period - size >= low[who])
                ok = ok[same[start[ok] - size] == same[start[ok] - size - period[ok]]]
                start[ok] -= size
            start -= period
            ok = end - start >= np.maximum(LEAST, TIMES * period)
            found.append((who[ok], start[ok], end[ok], period[ok]))
    who, *run = (np.concatenate(x) for x in zip(*found, strict=True))
    keep = _smallest(who, *run)
    return who[keep], Runs(*(x[keep] for x in run))


def _smallest(who: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which rows to keep so that each stretch has its smallest period only."""
    order = np.lexsort((period, end, start, who))
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in (who, start, end)], axis=0)
    return order[new]


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> Runs:
    """Runs of the texts whose words are ``hashes[bounds[i] : bounds[i + 1]]``, by start and period."""
    first, last = _repeated(hashes, bounds)
    if not len(first):
        return Runs(*[np.zeros(0, np.int64)] * 3)
    owner, k = _spread(last - first)
    word = first[owner] + k
    ids = np.unique(hashes[word], return_inverse=True)[1].astype(np.int32)
    starts = np.cumsum(last - first) - (last - first)
    grammar = repair(ids, starts)
    long = np.flatnonzero(grammar.size >= LEAST)
    at = grammar.at[long]
    who, run = _across(_names(ids, int((last - first).max())), at, at + grammar.left[long], at + grammar.size[long])
    rule = long[who]
    order = np.argsort(rule, kind="stable")
    rule, shift = rule[order], at[who[order]]
    start, end, period = run.start[order] - shift, run.end[order] - shift, run.period[order]
    begin = np.searchsorted(rule, grammar.rule)
    place, k = _spread(np.searchsorted(rule, grammar.rule, "right") - begin)
    i = begin[place] + k
    start, end, period = start[i] + grammar.place[place], end[i] + grammar.place[place], period[i]
    # A piece of a run lies within the whole run of the same period.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(ids) + 1)) if len(end) else end
    whole = np.ones(len(end), bool)
    whole[1:] = reach[1:] > reach[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    keep = _smallest(np.zeros(len(start), np.int64), start, end, period)
    start, end, period = word[start[keep]], word[end[keep] - 1] + 1, period[keep]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def _collapsed(texts: pa.Array) -> pa.Array:
    words = split_words(texts, fold_case=False)
    bounds = words.rows
    runs = find_runs(words.hashes, bounds)
    of_text = np.searchsorted(runs.start, bounds).astype(np.int32)
    text = np.searchsorted(bounds, runs.start, "right") - 1
    lists = pa.ListArray.from_arrays(
        pa.array(of_text),
        pa.StructArray.from_arrays([pa.array(runs.start - bounds[text]), pa.array(runs.end - runs.start), pa.array(runs.period)], ["start", "length", "period"]),
    )
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, runs.start + runs.period, 1)
    np.add.at(edges, runs.end, -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    # Copy the kept words with the white space after each, but for the last one of a text.
    starts, ends, owner = words.starts[kept], words.ends[kept], np.searchsorted(bounds, kept, "right") - 1
    more = np.append(owner[1:] == owner[:-1], False) if len(kept) else np.zeros(0, bool)
    data = np.append(words.data, np.uint8(0x20))
    data[ends[more]] = 0x20
    mark = np.zeros(len(data) + 1, np.int8)
    mark[starts] += 1
    stops = ends + more
    np.add.at(mark, stops, -1)
    out = data[np.cumsum(mark[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(owner, stops - starts, len(texts)).astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    kept_text = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())
    return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), lists, kept_text], ["n_words", "runs", "collapsed"])


def collapse_runs(text: Column) -> Column:
    """``n_words``, ``runs`` and ``collapsed`` of each whole text, as a struct.

    A run is a stretch of at least 24 words and 3 periods that can't be made longer: words one
    period apart are identical. Words are what lies between ASCII white space, told apart by hashes
    of 64 bits. ``runs`` has the number of the first word (from 0), the words and the smallest
    period of each, by start and period. ``collapsed`` keeps the first period of each run, with one
    space between words. A missing text has no words.
    """

    @F.arrow_udf(f"struct<n_words: bigint, runs: array<{RUN}>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        parts = [_collapsed(part) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else _collapsed(texts)

    return found(text.cast("string"))

"""Words of many texts at once, as numpy arrays of 64-bit hashes.

The texts of an Arrow array lie one after another in a single buffer. Word ends are found where
the kind of byte changes, and a word's hash comes from running sums over the buffer, so no Python
code runs for a single word. Work goes in pieces of bounded size, cut between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

SPACE, LETTER, DIGIT, OTHER = range(4)
_ASCII_SPACE = [0x20, *range(0x09, 0x0E)]


def _kinds(split_classes: bool) -> np.ndarray:
    kinds = np.full(256, LETTER, np.uint8)
    if split_classes:
        kinds[:128] = OTHER
        kinds[ord("0") : ord("9") + 1] = DIGIT
        kinds[ord("A") : ord("Z") + 1] = kinds[ord("a") : ord("z") + 1] = LETTER
    kinds[_ASCII_SPACE] = SPACE
    return kinds


def _byte_values(fold_case: bool) -> np.ndarray:
    """A random odd or even number for each byte; with ``fold_case``, A-Z share those of a-z."""
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


KINDS = {False: _kinds(False), True: _kinds(True)}
VALUES = {fold: _byte_values(fold) for fold in (False, True)}


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        inverse = pow(BASE, -1, 1 << 64)
        both = []
        for base in (BASE, inverse):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all bits."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return h ^ (h >> np.uint64(33))


class Words(NamedTuple):
    data: np.ndarray  # all texts as UTF-8 bytes
    hashes: np.ndarray  # uint64
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    rows: np.ndarray  # words of text i: rows[i] to rows[i + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins, with the end last. Missing texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]] if len(texts) else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def split_words(texts: pa.Array, split_classes: bool = False, fold_case: bool = True) -> Words:
    """Words between ASCII white space; with ``split_classes`` also cut where letters, digits and
    other characters meet. With ``fold_case``, words that differ only in A-Z and a-z share a hash."""
    data, bounds = text_bytes(texts)
    kinds = KINDS[split_classes]
    first = np.unique(bounds[:-1])
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data):  # go on to the next white space, so no word is cut
            gap = np.flatnonzero(kinds[data[end : end + 4096]] == SPACE)
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + 4096, len(data))
        piece = data[at:end]
        kind = kinds[piece]
        edge = np.empty(len(piece) + 1, bool)
        edge[0] = edge[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        edge[first[np.searchsorted(first, at) : np.searchsorted(first, end)] - at] = True
        cuts = np.flatnonzero(edge)
        word = kind[cuts[:-1]] != SPACE
        starts, ends = cuts[:-1][word], cuts[1:][word]
        power, inverse = _powers(1 << max(PIECE + 4096, len(piece)).bit_length())
        with np.errstate(over="ignore"):
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(VALUES[fold_case][piece] * power[: len(piece)], out=sums[1:])
            hashes = scramble((sums[ends] - sums[starts]) * inverse[starts])
        found.append((hashes, starts + at, ends + at))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, bounds))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words of one text, sorted; of a shorter text, all its words as one."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    n = min(size, len(hashes))
    with np.errstate(over="ignore"):
        run = np.full(len(hashes) - n + 1, n, np.uint64)
        for i in range(n):
            run = run * np.uint64(BASE) + hashes[i : len(hashes) - n + 1 + i]
    return np.unique(scramble(run).view(np.int64))


def slices(texts: pa.Array, most: int = 4 << 20) -> Iterator[pa.Array]:
    """``texts`` in turn, in slices of about ``most`` bytes; a longer text has a slice of its own."""
    sizes = np.diff(text_bytes(texts)[1])
    at = 0
    while at < len(texts):
        n = max(1, int(np.searchsorted(np.cumsum(sizes[at : at + 10_000]), most, "right")))
        yield texts.slice(at, n)
        at += n


def between_spaces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """What lies between single spaces: the distinct words, the number of each word in turn, and
    where each text begins among them, with the end last. An empty text has one empty word."""
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), np.array(coded.indices, np.int64), np.asarray(lists.offsets)

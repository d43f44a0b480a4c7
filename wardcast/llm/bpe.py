"""Byte-level byte pair encoding of whole texts, and the way back from ids to bytes.

A pre-token that is in the vocabulary is found by one probe of a minimal perfect hash. Any other
is merged pair by pair: its parts form a linked list over the bytes, and a heap hands out the pair
with the lowest rank.
"""

from __future__ import annotations

import base64
import heapq
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.llm.words import between_spaces, slices

#: How texts are cut before merging; white space is spelled out so that it means Unicode's.
_WS = r"\t-\r \x85\xa0  -     　"
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WS}\p{{L}}\p{{N}}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+"
)
#: A space between other white space: there, words can't be looked at one by one.
_JOINED = rf"  |[{_WS}] [{_WS}]"
MEMO, LONGEST = 1 << 19, 32  # pieces remembered at a time, and their most characters: below 100 MB a memo


class PerfectHash:
    """Each of n keys has its own number from 0 to n - 1.

    Keys fall into buckets; a bucket keeps the seed under which its keys land on free numbers. A
    bucket with one key keeps the number itself, as -1 - number.
    """

    def __init__(self, keys: list[bytes], seeds: array | None = None):
        """``seeds`` of an earlier build over the same keys save the search for them."""
        self.size = n = len(keys)
        if seeds is not None:
            self.seeds = seeds
            return
        self.seeds = array("i", [0]) * max(1, n // 2)
        buckets: dict[int, list[int]] = {}
        for i, key in enumerate(keys):
            buckets.setdefault(self._bucket(key), []).append(i)
        owner = [-1] * n
        free = iter(range(n))
        for bucket, held in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(held) == 1:
                slot = next(s for s in free if owner[s] < 0)
                self.seeds[bucket], owner[slot] = -1 - slot, held[0]
                continue
            seed = 1
            while True:
                slots = [xxhash.xxh64_intdigest(keys[i], seed) % n for i in held]
                if len(set(slots)) == len(slots) and all(owner[s] < 0 for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for i, s in zip(held, slots, strict=True):
                owner[s] = i

    def _bucket(self, key: bytes) -> int:
        return xxhash.xxh64_intdigest(key) % len(self.seeds)

    def slot(self, key: bytes) -> int:
        seed = self.seeds[self._bucket(key)]
        return -1 - seed if seed < 0 else xxhash.xxh64_intdigest(key, seed) % self.size


class _Memo(dict):
    """Ids of pieces of text seen before, packed as 4-byte integers."""

    def __init__(self, encode, lead: str | bytes = ""):
        self.encode, self.lead = encode, lead

    def __missing__(self, piece: str | bytes) -> bytes:
        ids = self.encode(self.lead + piece)
        if len(piece) <= LONGEST:
            if len(self) >= MEMO:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    def __init__(self, ranks: bytes, seeds: array | None = None):
        """``ranks``: lines of a token in base64 and its id; ``seeds``: of its perfect hash."""
        self.ranks = {base64.b64decode(t): int(i) for t, i in (line.split() for line in ranks.splitlines() if line)}
        by_id = {i: token for token, i in self.ranks.items()}
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id, default=-1) + 1)], pa.large_binary())
        self.pairs = [[self.ranks.get(bytes((a, b))) for b in range(256)] for a in range(256)]
        self.hash = PerfectHash(list(self.ranks), seeds)
        self.keys = sorted(self.ranks, key=self.hash.slot)
        self.ids = [array("i", [self.ranks[k]]).tobytes() for k in self.keys]
        self.first, self.spaced = _Memo(self._encode), _Memo(self._encode, " ")
        self.merged = _Memo(lambda piece: array("i", self.merge(piece)).tobytes(), b"")

    def merge(self, piece: bytes) -> list[int]:
        """Join the pair with the lowest rank, the leftmost first, until no pair is a token."""
        rank, pairs, n = self.ranks.get, self.pairs, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that begins here
        heap = [(r, i, i + 2) for i, (a, b) in enumerate(zip(piece, piece[1:], strict=False)) if (r := pairs[a][b]) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not 0 <= middle < n or end[middle] != stop:
                continue  # one of the two parts has grown since
            end[i], end[middle] = stop, -1
            if stop < n:
                before[stop] = i
                if (r := rank(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (p := before[i]) >= 0 and (r := rank(piece[p:stop])) is not None:
                heapq.heappush(heap, (r, p, stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def _whole(self, piece: bytes) -> bytes:
        slot = self.hash.slot(piece)
        return self.ids[slot] if self.keys[slot] == piece else self.merged[piece]

    def _encode(self, text: str) -> bytes:
        # Letters with or without a space before them are one pre-token.
        if text.isascii() and text[text.startswith(" ") :].isalpha():
            return self._whole(text.encode())
        return b"".join(self._whole(found[0].encode()) for found in PRE_TOKEN.finditer(text))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. Each distinct word is encoded once."""
        texts = texts.cast(pa.large_string()).fill_null("")
        joined = pc.match_substring_regex(texts, _JOINED)
        words, codes, starts = between_spaces(pc.if_else(joined, "", texts))
        # The first word has no space before it, and a text with other white space is taken whole.
        heads = [self.first[words[code]] for code in codes[starts[:-1]]]
        for i in np.flatnonzero(joined):
            heads[i] = self._encode(texts[int(i)].as_py())
        codes[starts[:-1]] = len(words) + np.arange(len(texts))
        ids = pa.array([*map(self.spaced.__getitem__, words), *heads], pa.large_binary()).take(pa.array(codes))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[starts] // 4 if len(texts) else np.zeros(1, np.int64)
        buffer = ids.buffers()[2] if len(texts) else None
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, buffer or pa.py_buffer(b"")])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids, one after another in a buffer that all lists share."""
        tokens = self.tokens.take(lists.flatten())
        ends = np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0)))
        offsets = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset :][ends] if len(tokens) else np.zeros(len(ends), np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), tokens.buffers()[2]]).cast(pa.binary())


_ENCODERS: dict[bytes, Encoder] = {}


def encoder(ranks: bytes, seeds: array | None = None) -> Encoder:
    """One encoder for each rank file and Python process."""
    key = xxhash.xxh128_digest(ranks)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(ranks, seeds)
    return _ENCODERS[key]


def _read(rank_file: str) -> tuple[bytes, array]:
    """The rank file (about a megabyte) and its perfect hash, to go to the tasks with a function."""
    with open(rank_file, "rb") as f:
        ranks = f.read()
    return ranks, encoder(ranks).hash.seeds


def encode(text: Column, rank_file: str) -> Column:
    """Ids of each whole text as ``array<int>``: none for an empty or missing text."""
    ranks, seeds = _read(rank_file)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own = encoder(ranks, seeds)
        found = pa.concat_arrays([own.encode(part) for part in slices(texts)] or [own.encode(texts)])
        pa.default_memory_pool().release_unused()
        return found

    return ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that ``ids`` stand for; none for a missing list."""
    ranks, seeds = _read(rank_file)

    @F.arrow_udf("binary")
    def text(lists: pa.Array) -> pa.Array:
        return encoder(ranks, seeds).decode(lists)

    return text(ids)

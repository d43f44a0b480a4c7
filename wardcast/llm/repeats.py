"""Remove passages that an earlier document already holds, byte by byte.

A passage is any string of ``LENGTH`` bytes. Each one belongs to an anchor, the place in it whose
next bytes have the smallest hash, so equal passages have equal anchors wherever they stand. Only
anchors that occur in several documents can lead to repeats. Where all of them have the same
surroundings, as inside of copied text, the first document holds every passage there. Other
surroundings, as at the ends of copied text, meet by the anchor's hash, each distinct one once.
They are cut down to the stretches whose passages may stand elsewhere too, and a suffix array over
the distinct stretches brings equal passages together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.suffix_array import suffix_array
from wardcast.llm.words import BASE, scramble, slices, text_bytes
from wardcast.session import run_folder

LENGTH = 50
GRAM = 16  # bytes that an anchor's hash covers
PIECE = 1 << 16  # bytes of text searched for anchors at a time
BLOCK = 1 << 20  # bytes of surroundings compared at a time, unless one anchor has more
ARRAY = 20_000  # bytes of stretches that share a suffix array, unless one anchor has more
COUNT = 6  # bits for the number of an anchor's passages
RAW = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on, put together from powers of two."""
    with np.errstate(over="ignore"):
        part, width = RAW[data], 1
        out, done = np.zeros(len(data) + 1, np.uint64), 0
        while True:
            if size & width:
                n = max(0, len(data) + 1 - done - width)
                out = out[:n] * np.uint64(pow(BASE, width, 1 << 64)) + part[done : done + n]
                done += width
            if done == size:
                return scramble(out)
            part = part[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + part[width:]
            width *= 2


def anchors_of(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For every anchor in texts that lie one after another: its hash, a digest of its surroundings,
    where its first passage begins in ``data``, and its number of passages. The digest holds that
    number too, in its last ``COUNT`` bits."""
    starts, ends = bounds[:-1], bounds[1:]
    some = ends > starts
    whole = np.ones(len(data), bool)  # a passage that begins here ends in the same text
    whole[np.maximum(ends[some, None] - np.arange(1, LENGTH), starts[some, None])] = False
    wide = LENGTH - GRAM + 1
    found = [[np.zeros(0, np.int64)] * 4]
    i = 0
    while i + LENGTH <= len(data):
        end = i + PIECE + GRAM - 1
        grams = string_hashes(data[i:end], GRAM)
        # 48 bits tell most anchors apart; the place in the other 16 lets the first of equals win.
        least = grams & ~np.uint64(0xFFFF)
        least |= np.arange(len(least), dtype=np.uint64)
        seen = 1
        while seen < wide:
            more = min(seen, wide - seen)
            least = np.minimum(least[:-more], least[more:])
            seen += more
        passages = np.flatnonzero(whole[i : i + len(least)])
        at = (least[passages] & np.uint64(0xFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        count = np.diff(new, append=len(passages))
        step = len(least)
        if end < len(data) and len(new) and passages[-1] == step - 1:  # more of its passages may follow
            step = int(passages[new[-1]])
            new, count = new[:-1], count[:-1]
        first, at = passages[new], at[new]
        digest = count.astype(np.uint64)
        with np.errstate(over="ignore"):
            for start in (first, first + count - 1):  # these two passages cover the surroundings
                for k in (*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM):
                    digest = scramble(digest * np.uint64(BASE) + grams[start + k])
        around = digest.view(np.int64) >> COUNT << COUNT | count
        found.append([(grams[at] >> np.uint64(16)).astype(np.int64), around, first + i, count])
        i = i + step if end < len(data) else len(data)
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All anchors of whole texts, given as rows (``doc_id, mark, text``). A batch of texts has many
    times as many anchors as rows, so they leave in parts."""
    for batch in batches:
        keys, done = [batch[c].to_numpy() for c in ("mark", "doc_id")], 0
        for texts in slices(batch["text"], BLOCK):
            data, bounds = text_bytes(texts)
            hashes, around, first, _ = anchors_of(data, bounds)
            row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(first, bounds)))
            columns = [around, hashes, *(k[done + row] for k in keys), first - bounds[row]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["around", "hash", "mark", "doc_id", "first"])
            done += len(texts)
        pa.default_memory_pool().release_unused()


def earliest(surroundings: list[bytes], owners: list[int]) -> list[list[int]]:
    """For every passage of each string, the smallest owner of a string that holds it."""
    text, starts = [], []
    for s in surroundings:
        starts.append(len(text))
        text += [b + 2 for b in s]
        text.append(1)
    text.append(0)
    joined = b"\0".join(surroundings)
    result = [[o] * (len(s) - LENGTH + 1) for s, o in zip(surroundings, owners, strict=True)]
    passage = {start + i: (k, i) for k, (start, held) in enumerate(zip(starts, result, strict=True)) for i in range(len(held))}
    equal: list[tuple[int, int]] = []
    last = None
    for at in [*(i for i in suffix_array(text) if i in passage), None]:
        now = None if at is None else joined[at : at + LENGTH]
        if now != last and equal:
            if len(equal) > 1:
                least = min(owners[k] for k, _ in equal)
                for k, i in equal:
                    result[k][i] = least
            equal = []
        if at is not None:
            equal.append(passage[at])
        last = now
    return result


def within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... anew for each of ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def repeats_in(anchor: np.ndarray, surroundings: pa.Array, owner: np.ndarray) -> np.ndarray:
    """For every passage of each of the ``surroundings``, which are in order of their ``anchor``, the
    smallest owner of one that holds it.

    Passages whose hash stands nowhere else are their owner's alone. The stretches that the others
    cover are compared byte by byte, equal ones as one.
    """
    data, bounds = text_bytes(surroundings)
    counts = np.diff(bounds) - LENGTH + 1
    row = np.repeat(np.arange(len(counts)), counts)
    at = bounds[row] + within(counts)
    result = owner[row]
    hashes = [string_hashes(data[i : i + PIECE + LENGTH - 1], LENGTH) for i in range(0, len(data) - LENGTH + 1, PIECE)]
    _, which, often = np.unique(np.concatenate(hashes)[at], return_inverse=True, return_counts=True)
    again = np.flatnonzero(often[which] > 1)
    if not len(again):
        return result
    begin = np.flatnonzero((np.diff(again, prepend=-2) > 1) | (np.diff(row[again], prepend=-1) > 0))
    sizes = np.diff(begin, append=len(again))
    begin = again[begin]

    raw = data.tobytes()
    known: dict[tuple[int, bytes], int] = {}
    number = np.empty(len(begin), np.int64)
    for k, (a, i, n) in enumerate(zip(anchor[row[begin]].tolist(), at[begin].tolist(), sizes.tolist(), strict=True)):
        number[k] = known.setdefault((a, raw[i : i + n + LENGTH - 1]), len(known))
    least = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(least, number, owner[row[begin]])

    owners: list[list[int]] = []
    block: list[bytes] = []
    size, before = 0, None
    for a, stretch in [*known, (None, b"")]:
        if a is None or (size > ARRAY and a != before):
            owners += earliest(block, least[len(owners) : len(owners) + len(block)].tolist())
            block, size = [], 0
        block.append(stretch)
        size += len(stretch)
        before = a
    lengths = np.array([len(o) for o in owners])
    flat = np.concatenate([np.array(o, np.int64) for o in owners])
    result[np.repeat(begin, sizes) + within(sizes)] = flat[np.repeat((np.cumsum(lengths) - lengths)[number], sizes) + within(sizes)]
    return result


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``repeats_in`` over rows (``hash, around, passage, owner, last``) in order of the hash, whole
    hashes at a time. Gives runs of passages with one owner, if a document up to ``last`` repeats them."""
    waiting: list[pa.RecordBatch] = []

    def done(rows: pa.Table) -> pa.RecordBatch:
        anchor, owner, last = (rows[c].to_numpy() for c in ("hash", "owner", "last"))
        passages = rows["passage"].combine_chunks().cast(pa.large_string(), safe=False)  # cuts may fall inside a character
        counts = np.diff(text_bytes(passages)[1]) - LENGTH + 1
        row, nth = np.repeat(np.arange(len(counts)), counts), within(counts)
        owners = repeats_in(anchor, passages, owner)
        new = np.flatnonzero((nth == 0) | (np.diff(owners, prepend=0) != 0))
        size = np.diff(new, append=len(owners))
        keep = owners[new] < last[row[new]]
        new, size = new[keep], size[keep]
        columns = [anchor[row[new]], rows["around"].to_numpy()[row[new]], nth[new], size, owners[new]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["hash", "around", "skip", "size", "owner"])

    for batch in batches:
        waiting.append(batch)
        if sum(b["passage"].nbytes for b in waiting) > BLOCK:
            rows = pa.Table.from_batches(waiting)
            whole = int(np.searchsorted(rows["hash"].to_numpy(), rows["hash"][-1].as_py()))
            if whole:
                yield done(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
                del rows
                pa.default_memory_pool().release_unused()
    if sum(b.num_rows for b in waiting):
        yield done(pa.Table.from_batches(waiting))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their ``passages``, which are runs (``first, count``) of passages that start one
    byte after another."""
    for batch in batches:
        at = 0
        for texts in slices(batch["text"], BLOCK):
            data, bounds = text_bytes(texts)
            kept, removed, spans = [], [], []
            for i, j, found in zip(bounds, bounds[1:], batch["passages"].slice(at, len(texts))):
                own = data[i:j]
                change = np.zeros(len(own) + 1, np.int64)
                if found.is_valid and len(found.values):
                    first, count = (found.values.field(c).to_numpy() for c in ("first", "count"))
                    np.add.at(change, first, 1)
                    np.add.at(change, first + count + LENGTH - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept.append(own[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            columns = [batch["doc_id"].slice(at, len(texts)), pa.array(np.diff(bounds)), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "kept", "n_removed", "n_spans"])
            at += len(texts)
        pa.default_memory_pool().release_unused()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, kept, n_removed, n_spans`` for every row of ``docs``.

    A byte goes if it lies in a passage of 50 bytes that also starts in a document with a smaller
    id; all passages are judged on the texts as they came. ``kept`` are the other bytes, in order: a
    cut may fall inside a character. Missing texts count as empty. A row without an id comes
    neither before nor after others, so it keeps all and takes nothing from them.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Tells rows with one id and different texts apart, and is 0 for all others.
    mark = F.xxhash64("text")
    unsure = stored(
        rows.groupBy("doc_id").agg(F.min(mark).alias("least"), F.max(mark).alias("most")).filter("least < most").select(F.col("doc_id").alias("twice")), "ids"
    )
    rows = rows.join(unsure, F.col("doc_id") == F.col("twice"), "left").select("doc_id", "text", F.when(F.col("twice").isNotNull(), mark).otherwise(0).alias("mark"))
    text_key = ["doc_id", "mark"]
    # Random values first and small ones last: shuffled rows shrink most in this order.
    spots = rows.filter("doc_id is not null").select(*text_key, "text").mapInArrow(_anchors, "around long, hash long, mark long, doc_id long, first long")
    shared = stored(
        spots.groupBy("hash")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("around").alias("one"), F.max("around").alias("other"))
        .filter("low < high").select("hash", "low", (F.col("one") != F.col("other")).alias("mixed")),
        "shared",
    )
    first, count = F.col("first").cast("int"), F.col("around").bitwiseAND(F.lit((1 << COUNT) - 1)).cast("int")
    found = stored(
        spots.join(shared, "hash").filter("mixed or doc_id > low").groupBy(*text_key).agg(
            F.collect_list(F.when(~F.col("mixed"), F.struct(first.alias("first"), count.alias("count")))).alias("copied"),
            F.collect_list(F.when(F.col("mixed"), F.struct("hash", "around", first.alias("first")))).alias("unclear"),
        ),
        "found",
    )

    unclear = found.filter(F.size("unclear") > 0)
    distinct = (
        rows.join(unclear, text_key).select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("unclear").alias("s")).select("doc_id", "text", "s.*")
        .select("hash", "around", F.substring("text", first + 1, count + LENGTH - 1).alias("passage"), "doc_id")
        .groupBy("hash", "around").agg(F.first("passage").alias("passage"), F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    )
    repeats = stored(
        distinct.repartition("hash").sortWithinPartitions("hash").mapInArrow(_compared, "hash long, around long, skip long, size long, owner long"), "repeats"
    )
    others = (
        unclear.select(*text_key, F.explode("unclear").alias("s")).select(*text_key, "s.*")
        .join(repeats, ["hash", "around"]).filter("owner < doc_id")
        .groupBy(*text_key).agg(F.collect_list(F.struct((first + F.col("skip")).cast("int").alias("first"), F.col("size").cast("int").alias("count"))).alias("others"))
    )
    none = F.array().cast("array<struct<first: int, count: int>>")
    passages = F.concat(F.coalesce("copied", none), F.coalesce("others", none))
    return (
        rows.join(found.select(*text_key, "copied"), text_key, "left").join(others, text_key, "left")
        .select("doc_id", "text", passages.alias("passages"))
        .mapInArrow(_cut, "doc_id long, n_bytes long, kept binary, n_removed long, n_spans long")
    )

"""Token counts of documents, kept in a cache so that no text is counted twice.

The cache is a table of (digest of the content, digest of the tokenizer file, tokens). New
contents are found by a join, counted once for each distinct digest, and appended.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wardcast.llm.words import between_spaces, slices
from wardcast.session import run_folder

CACHE = "content binary, tokenizer string, n_tokens long"
MEMO, LONGEST = 1 << 18, 64  # words remembered at a time, and their most characters: about 40 MB
BATCH = 2_000
#: How wordwise tokenizers cut texts.
WORDWISE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COUNTERS: dict[str, "WordCounter"] = {}


def normalised(text: Column) -> Column:
    """The text as the tokenizer tells texts apart: runs of ASCII white space count as one space."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[ \t\n\r]+", " ")


class WordCounter:
    """Counts tokens word by word, with the counts of words seen before.

    Right for tokenizers that never join or look across white space.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.seen: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Count new words. A full stop or comma after a letter is a token of its own."""
        parts: dict[str, list[tuple[str, int]]] = {}
        for word in words:
            stem = word.rstrip(".,")
            tail = len(word) - len(stem)
            if tail != 1 or not stem[-1:].lower().isalpha():
                stem, tail = word, 0
            parts.setdefault(stem.lower() if stem.isascii() and "<|" not in stem else stem, []).append((word, tail))
        stems = list(parts)
        for i in range(0, len(stems), BATCH):
            some = stems[i : i + BATCH]
            for stem, got in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                n = len(got)
                for word, tail in parts[stem]:
                    self.seen[word] = n + tail

    def count(self, texts: pa.Array) -> np.ndarray:
        words, codes, starts = between_spaces(texts)
        new = {w for w in words if w not in self.seen}
        if len(self.seen) + len(new) > MEMO:
            self.seen.clear()
            new = set(words)
        self.learn(new)
        counts = np.array([self.seen[w] for w in words], np.int64)
        for w in new:
            if len(w) > LONGEST:
                del self.seen[w]
        return np.add.reduceat(counts[codes], starts[:-1])


def is_wordwise(definition: str) -> bool:
    """Whether a tokenizer drops white space and ends its words there, so that words can be counted
    one by one. Others count whole texts."""
    parts = json.loads(definition)
    cut = ((parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    lowers = {"type": "Lowercase"} in ((parts.get("normalizer") or {}).get("normalizers") or [])
    return lowers and cut.get("pattern", {}).get("Regex") == WORDWISE and cut.get("behavior") == "Removed" and cut.get("invert") is True


def count_tokens(text: Column, tokenizer_file: str) -> Column:
    """Tokens of each text, without begin or end tokens. For a wordwise tokenizer, the text must be
    ``normalised``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    key, wordwise = hashlib.sha256(definition.encode()).hexdigest(), is_wordwise(definition)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        if key not in _COUNTERS:
            _COUNTERS[key] = WordCounter(definition)
        # Spark runs a worker for each core already; more threads only take more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own, counts = _COUNTERS[key], [np.zeros(0, np.int64)]
        for part in slices(texts):
            if wordwise:
                counts.append(own.count(part))
            else:
                counts.append(np.array([len(e) for e in own.tokenizer.encode_batch_fast(part.to_pylist(), add_special_tokens=False)]))
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate(counts), pa.int64())

    return tokens(text)


def cached_counts(
    docs: DataFrame, tokenizer_file: str, cache: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``; a missing text counts as empty.

    ``cache`` is the folder of the stored counts. Contents that it lacks are counted and appended.
    Without a folder, the run begins with an empty cache of its own. Two runs that append at once
    may both store a content: the counts are equal, and reading takes one.
    """
    spark = docs.sparkSession
    cache = cache or run_folder(spark, "token-counts")
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    version = hashlib.sha256(definition).hexdigest()

    def stored() -> DataFrame:
        try:
            rows = spark.read.schema(CACHE).parquet(cache)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = spark.createDataFrame([], CACHE)
        return rows.filter(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    size = F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long")
    plain = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    text = normalised(F.col(text_col)) if is_wordwise(definition.decode()) else plain
    rows = docs.select(F.col(id_col).alias("doc_id"), size.alias("n_bytes"), text.alias("text"))
    rows = rows.withColumn("content", F.unhex(F.sha2("text", 256)))
    new = rows.select("content", "text").join(stored(), "content", "left_anti").dropDuplicates(["content"])
    new.select("content", F.lit(version).alias("tokenizer"), count_tokens(F.col("text"), tokenizer_file).alias("n_tokens")).write.mode("append").parquet(cache)
    return rows.select("doc_id", "n_bytes", "content").join(stored(), "content").select("doc_id", "n_bytes", "n_tokens")

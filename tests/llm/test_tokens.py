import os

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardcast.llm import bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def words():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_library_and_decode_to_the_text(odd_docs, ranks):
    with open(ranks, "rb") as f:
        own = bpe.encoder(f.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    rows = odd_docs.withColumn("ids", bpe.encode(F.col("text"), ranks)).withColumn("back", bpe.decode(F.col("ids"), ranks)).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_perfect_hash_gives_every_key_its_own_number():
    for n in (1, 2, 7, 1000):
        keys = [f"key {i}".encode() for i in range(n)]
        assert sorted(map(bpe.PerfectHash(keys).slot, keys)) == list(range(n))


def test_empty_table(no_docs, ranks, words):
    assert no_docs.select(bpe.decode(bpe.encode(F.col("text"), ranks), ranks)).count() == 0
    assert token_counts.cached_counts(no_docs, words).count() == 0


def test_counts_equal_the_library(odd_docs, words):
    library = Tokenizer.from_file(words)
    texts = {r.doc_id: r.text or "" for r in odd_docs.filter("doc_id is not null").collect()}
    rows = token_counts.cached_counts(odd_docs, words).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        if r.doc_id is not None:
            assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids), texts[r.doc_id][:50]
            assert r.n_bytes == len(texts[r.doc_id].encode())


def test_cache_grows_by_new_contents_only(spark, odd_docs, words, tmp_path):
    cache = str(tmp_path / "cache")
    half = odd_docs.filter("doc_id < 8")
    token_counts.cached_counts(half, words, cache)
    assert spark.read.parquet(cache).count() == 5
    # A count planted in the cache is used, so stored contents aren't counted again.
    planted = spark.createDataFrame([("planted",)], "text string").select(
        F.unhex(F.sha2("text", 256)).alias("content"), F.lit(spark.read.parquet(cache).first().tokenizer).alias("tokenizer"), F.lit(77).cast("long").alias("n_tokens")
    )
    planted.write.mode("append").parquet(cache)
    more = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(99, "planted")], "doc_id long, text string"))
    got = token_counts.cached_counts(more, words, cache)
    assert got.filter("doc_id = 99").first().n_tokens == 77
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count()


def test_other_tokenizers_count_whole_texts(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.filter("doc_id is not null").collect()}
    counts = {r.doc_id: r.n_tokens for r in token_counts.cached_counts(odd_docs, path).collect() if r.doc_id is not None}
    assert counts == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}


def test_texts_longer_than_a_piece(spark, ranks, words):
    texts = ["word other, words! " * 200_000, " lead and  two spaces" * 60_000, "ab" * 600_000, "déjà vu\n" * 150_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = docs.select("doc_id", "text", bpe.encode(docs.text, ranks).alias("ids"))
    with open(ranks, "rb") as f:
        own = bpe.encoder(f.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for r in ids.withColumn("back", bpe.decode(ids.ids, ranks)).collect():
        assert bytes(r.back).decode() == r.text
        if r.doc_id != 2:
            assert r.ids == library.encode_ordinary(r.text)
    counts = {r.doc_id: r.n_tokens for r in token_counts.cached_counts(docs, words).collect()}
    counter = Tokenizer.from_file(words)
    assert counts == {i: len(counter.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}

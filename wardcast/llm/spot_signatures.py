"""Fingerprints of documents from the words that follow common words.

A chain of content words right after a common word is a spot signature. Common words stand all
through running text and seldom in menus and lists, so the set of its signatures tells a
document by its prose. Sets are compared by Jaccard similarity, and only where their lengths
allow the least similarity that counts.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be been but by can for from had has have he her his if in is it its not of on or she "
    "that the their they this to was we were which will with you "
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas pour "
    "que qui sa se ses son sont sur un une vous "
    "aber als auch auf aus bei das dem den der die durch ein eine einer er es für haben hat ich im ist mit "
    "nach nicht noch nur oder sich sie sind so über um und von vor war werden wie wir wird zu zum zur "
    "al como con del ella el ellos era esta este fue ha las lo los más muy no o para pero por porque se si sin "
    "sobre su sus también una y ya"
).split()
LEAST = 0.05  # likeness below this counts as none


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column) -> Column:
    """The distinct spot signatures of a text as ``array<int>``, in ascending order.

    A signature is a hash of a common word and the next two content words, the first of which
    follows it directly. A text that has none gets one for all its words together, or, without
    words, for its characters. An empty or missing text has no signature.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def spots(words: Column) -> Column:
        content = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: ~F.get(words, i).isin(COMMON_WORDS))

        def chains(at: Column) -> Column:
            def chain(i: Column, k: Column) -> Column:
                after_common = (i > 0) & F.when(k == 0, True).otherwise(F.get(at, k - 1) != i - 1)
                return F.when(after_common, F.hash(F.get(words, i - 1), F.get(words, i), F.get(words, F.get(at, k + 1))))

            return F.array_sort(F.array_distinct(F.array_compact(F.transform(at, chain))))

        return F.when(F.size(words) > 0, _let(content, chains)).otherwise(F.array().cast("array<int>"))

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    found = _let(words, lambda w: _let(spots(w), lambda s: F.when(F.size(s) > 0, s).when(F.size(w) > 0, F.array(F.hash(w)))))
    return F.when(text == "", F.array().cast("array<int>")).otherwise(F.coalesce(found, F.array(F.hash(text))))


def length_class(found: Column) -> Column:
    """Sets more than one class apart differ in length by more than ``LEAST`` allows."""
    return F.floor(F.log(F.greatest(F.size(found), F.lit(1)).cast("double")) / math.log(1 / LEAST))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1; 1 for two empty ones.

    The sets are only intersected if they lie in the same or in neighbouring length classes and the
    ratio of their lengths, which no similarity exceeds, is at least ``LEAST``.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    near = (F.abs(length_class(a) - length_class(b)) <= 1) & (small >= LEAST * large)
    jaccard = _let(F.size(F.array_intersect(a, b)), lambda n: n / (large + small - n))
    return F.when(large == 0, 1.0).when(near, jaccard).otherwise(0.0)


def as_text(found: Column) -> Column:
    """A fingerprint to store or compare: the length class and all signatures."""
    return F.concat_ws(":", length_class(found).cast("string"), F.array_join(found.cast("array<string>"), " "))


def in_order(docs: DataFrame, blocks: int | None = None) -> tuple[DataFrame, Window]:
    """``docs`` (``doc_id, text``) in blocks of ascending ids, and a window in which each row's next
    document follows it; after the last comes the first.

    The first row of every block also stands at the end of the block before, marked ``guest``. Only
    the first id of each block reaches the driver. Rows without an id have a block of their own.
    """
    spark = docs.sparkSession
    blocks = blocks or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("double").alias("at")).filter("at is not null")
    cuts = sorted(set(ids.approxQuantile("at", [i / blocks for i in range(1, blocks)], 0.25 / blocks)))
    splits = [-math.inf, *cuts, math.inf]
    cut = Bucketizer(splits=splits if len(splits) > 2 else [-math.inf, 0.0, math.inf], inputCol="at", outputCol="block", handleInvalid="keep")
    rows = cut.transform(docs.withColumn("at", F.col("doc_id").cast("double"))).drop("at")
    starts = sorted(rows.filter("doc_id is not null").groupBy("block").agg(F.min("doc_id")).collect())
    before = [(first, starts[i - 1][0]) for i, (_, first) in enumerate(starts)]
    places = F.array(F.struct(F.col("block"), F.lit(False).alias("guest")))
    if before:
        heads = spark.createDataFrame(before, "head long, before double")
        rows = rows.join(F.broadcast(heads), F.col("doc_id") == F.col("head"), "left")
        both = F.array(F.struct(F.col("block"), F.lit(False).alias("guest")), F.struct(F.col("before").alias("block"), F.lit(True).alias("guest")))
        places = F.when(F.col("head").isNotNull(), both).otherwise(places)
    rows = rows.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*", F.xxhash64("text").alias("tie"))
    return rows, Window.partitionBy("block").orderBy("guest", "doc_id", "tie")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: ``doc_id, n_chars, edited, signatures, edited_signatures,
    near_edited, near_next`` for every row.

    The edit replaces the second half of a text by as many characters from the start of the next
    document, by ascending id; the first follows the last. Missing texts count as empty. A row
    without an id has no next document: its edit only cuts, and ``near_next`` compares with nothing.
    """
    rows, order = in_order(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    )
    follow = lambda c: F.when(F.col("doc_id").isNotNull(), F.lead(c).over(order))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring(F.coalesce("next", F.lit("")), F.lit(1), half))
    none = F.array().cast("array<int>")
    return (
        rows.withColumn("next", follow("text"))
        .withColumn("n_chars", F.char_length("text"))
        .select("doc_id", "block", "guest", "tie", F.col("n_chars").cast("long"), edited.alias("edited"), signatures(F.col("text")).alias("signatures"))
        .withColumn("next_signatures", F.coalesce(follow("signatures"), none))
        .filter("not guest")
        .withColumn("edited_signatures", signatures(F.col("edited")))
        .select(
            "doc_id", "n_chars", "edited", "signatures", "edited_signatures",
            likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
            likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
        )
    )

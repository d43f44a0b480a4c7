"""Judge web addresses by host and path rules, and by boosted trees where no rule fits.

The trees see only the shape of the address: lengths, depth, share of digits, entropy, number of
parameters, and what the labelled addresses say about its suffix. Their labels are the verdicts
of the rules, so the model carries the rules' judgement over to addresses that look alike.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.session import run_folder

ALLOW, BLOCK = "allow", "block"
FEATURES = ["length", "host_length", "path_length", "depth", "labels", "digits", "entropy", "parameters", "suffix_share", "suffix_seen"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path, both empty for a missing address or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule ``host/path`` that fits, as ``struct<rule, verdict>``, else null.

    A rule fits its host and every subdomain when the path starts with the rule's path. Rules are
    a short configured list; each becomes one condition. Of equally long ones, the first wins.
    """
    tests = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        tests.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<rule: string, verdict: string>")


def entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.greatest(F.length(text), F.lit(1))
    chars = F.array_distinct(F.split(text, ""))
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    return F.aggregate(chars, F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(-share(c) * F.log2(share(c))))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Adds the features that need no corpus to ``page_id, url, host, path, rule, verdict``."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return pages.select(
        "*",
        F.length(url).cast("double").alias("length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        F.regexp_count("host", F.lit(r"[^.]+")).cast("double").alias("labels"),
        (F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1))).alias("digits"),
        entropy(url).alias("entropy"),
        F.regexp_count(query, F.lit("[^&]+")).cast("double").alias("parameters"),
        F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"),
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    most_labelled: int = 100_000,
    trees: int = 12,
    seed: int = 7,
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The verdict is the longest fitting rule's, else the model's. The model is fitted on about
    ``most_labelled`` of the addresses that a rule judges, chosen by a hash of the address; every
    other count covers all rows. If the rules give fewer than two verdicts, there is nothing to
    learn: addresses without a rule then get the only verdict seen, or ``allow``.
    """
    spark = pages.sparkSession
    path = run_folder(spark, "url-features")
    base = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    host, rest = host_and_path(F.col("url"))
    judged = base.withColumn("host", host).withColumn("path", rest)
    judged = judged.withColumn("hit", fitting_rule(F.col("host"), F.col("path"), rules))
    lexical_features(judged.select("page_id", "url", "host", "path", "hit.rule", "hit.verdict")).write.parquet(path)
    rows = spark.read.parquet(path)
    seen = {r[0]: r[1] for r in rows.filter("rule is not null").groupBy("verdict").count().collect()}
    columns = ["page_id", "host", "path", "rule"]
    if len(seen) < 2:
        return rows.select(*columns, F.coalesce("verdict", F.lit(next(iter(seen), ALLOW))).alias("verdict"))
    share = min(1.0, most_labelled / sum(seen.values()))
    picked = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1_000_000)) < round(share * 1_000_000)
    labelled = rows.filter(F.col("rule").isNotNull() & picked).withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    # At most one row for each labelled address, so this side is bounded by most_labelled.
    suffixes = labelled.groupBy("suffix").agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_share"), F.log1p(F.count("*").cast("double")).alias("suffix_seen")
    )
    whole = lambda df: VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df.join(F.broadcast(suffixes), "suffix", "left").na.fill({"suffix_share": 0.5, "suffix_seen": 0.0})
    )
    model = GBTClassifier(maxIter=trees, maxDepth=5, stepSize=0.3, seed=seed, checkpointInterval=-1).fit(whole(labelled))
    verdict = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return model.transform(whole(rows)).select(*columns, F.coalesce("verdict", verdict).alias("verdict"))

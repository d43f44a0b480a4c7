"""Medians, bins, profiles and type conversions on small tables with ties, nulls and edges."""

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcast.operators.profile import column_profile, exact_median
from wardcast.operators.series import densify, fill_forward_backward
from wardcast.plans.revenue import bin_number
from wardcast.sources.tables import coerce, rejected_values


def test_median_equals_the_built_in_one(spark):
    rnd = random.Random(1)
    groups = {f"g{n}": [rnd.choice([None, 1.5, rnd.random() * 10 ** rnd.randint(0, 7)]) for _ in range(n)] for n in (1, 2, 3, 4, 99, 100, 5000)}
    groups["same"] = [7.0] * 500
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double").cache()
    want = {r.g: r.m for r in rows.groupBy("g").agg(F.median("v").alias("m")).collect() if r.m is not None}
    got = {r.g: r["median"] for r in exact_median(rows, ["g"], "v").collect()}
    assert got.keys() == want.keys() and all(abs(got[g] - want[g]) <= 1e-12 * abs(want[g]) for g in want)


def test_values_on_edges_belong_to_the_bin_that_begins_there(spark):
    low, high, bins = 0.1, 7.3, 50
    edge = lambda i: F.lit(low) + (F.lit(i) - 1) * ((F.lit(high) - F.lit(low)) / bins)
    edges = spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), edge(i).alias("v")) for i in range(1, bins + 1)])).alias("e")).select("e.*")
    number = lambda v: bin_number(v, F.lit(low), F.lit(high), bins)
    assert edges.where(number(F.col("v")) != F.col("i")).isEmpty()
    assert spark.range(1).select(number(F.lit(high)), bin_number(F.lit(3.0), F.lit(3.0), F.lit(3.0), 5)).first()[:] == (50, 1)


def test_profile_counts_values_once(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", None), (2, None, None)], "x int, y string, z double")
    got = {r.column_name: (r.non_null, r.pct_filled, r.distinct_values, r["rank"]) for r in column_profile(rows).collect()}
    assert got == {"x": (3, 100.0, 2, 1), "y": (2, 66.7, 1, 2), "z": (0, 0.0, 0, 3)}
    assert [r.non_null for r in column_profile(rows.limit(0)).collect()] == [0, 0, 0]


def test_series_without_gaps_and_filled_both_ways(spark):
    rows = spark.createDataFrame([("a", "2024-02-27", 5), ("a", "2024-03-01", None), ("b", "2024-01-01", 1)], "k string, d string, n int")
    rows = rows.select("k", F.to_date("d").alias("date"), "n")
    values = lambda df: [r.n for r in df.orderBy("k", "date").collect()]
    assert values(densify(rows, ["k"], ["n"])) == [5, 0, 0, 0, 1]
    assert values(densify(rows, ["k"], ["n"], fill=None)) == [5, None, None, None, 1]
    days = spark.createDataFrame([("a", i, v) for i, v in enumerate([None, None, 3, None, 4, None])], "k string, date int, n int")
    assert values(fill_forward_backward(days, ["k"], ["n"])) == [3, 3, 3, 3, 4, 4]


def test_values_without_a_place_in_their_type_become_null_and_are_counted(spark):
    rows = spark.createDataFrame([("7", "2024-02-30"), ("seven", "2024-02-29"), (None, None)], "n string, day string")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("day", T.DateType())])
    assert [(r.n, str(r.day)) for r in coerce(rows, schema).collect()] == [(7, "None"), (None, "2024-02-29"), (None, "None")]
    assert {r.column: r.rejected for r in rejected_values(rows, schema).collect()} == {"n": 1, "day": 1}

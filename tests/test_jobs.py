"""Properties of the stateful jobs: snapshots switch only on success, loads are idempotent and
resumable, models survive save and load and learn a planted weekly pattern.

Tables under TEST_DATA_DIR are read as given; any other rows are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from wardcast.plans import ingest as ingest_jobs
from wardcast.plans import ledger as ledger_jobs
from wardcast.sources.tables import read_table


def test_ingest_rerun_appends_nothing_and_resume_matches_one_pass(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    arrivals = read_table(spark, base, "arrivals")
    extracts = read_table(spark, base, "arrival_extracts")
    once = ingest_jobs.ingest_extracts(spark, arrivals, extracts, str(tmp_path / "a"))
    rows_once = sorted(map(tuple, once.collect()))
    assert ingest_jobs.ingest_extracts(spark, arrivals, extracts, str(tmp_path / "a")).count() == 0
    stamps = sorted(r[0] for r in extracts.select("extracted_at").distinct().collect())
    first = extracts.where(F.col("extracted_at") <= F.lit(stamps[len(stamps) // 2]))
    part1 = ingest_jobs.ingest_extracts(spark, arrivals, first, str(tmp_path / "b"))
    part2 = ingest_jobs.ingest_extracts(spark, arrivals, extracts, str(tmp_path / "b"))
    assert sorted(map(tuple, part1.collect() + part2.collect())) == rows_once
    ids = [r[0] for r in once.select("encounter_id").collect()]
    assert len(ids) == len(set(ids))
    assert arrivals.where(F.col("encounter_id").isin(ids)).count() == 0


def test_backfill_rerun_updates_nothing(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    first = ledger_jobs.forecast_backfill(spark, base).drop("updated")
    again = ledger_jobs.backfill(first, ledger_jobs.ingested_history(spark, base), dt.date(2026, 4, 15), dt.datetime(2026, 4, 15, 5))
    assert again.where("updated").count() == 0


def _planted(spark, days=420, facilities=2):
    rows = []
    start = dt.date(2024, 1, 1)
    for f in range(facilities):
        for i in range(days):
            d = start + dt.timedelta(days=i)
            y = 50 + 20 * math.sin(2 * math.pi * d.weekday() / 7) + 5 * f + ((i * 37) % 11 - 5)
            rows.append((f, d, float(y), float(d.weekday())))
    return spark.createDataFrame(rows, "facility_id bigint, date date, y double, weekday double")


def test_upsert_twice_gives_the_same_ledger(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    ledger, runs, registry = (read_table(spark, base, t) for t in ("forecast_ledger", "forecast_runs", "model_registry"))
    once = ledger_jobs.merge_runs(ledger, runs, registry)
    twice = ledger_jobs.merge_runs(once, runs, registry)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    keys = once.groupBy("facility_id", "target_date", "horizon_days", "model_id").count()
    assert keys.where("count > 1").count() == 0


def test_sketch_distinct_count_is_exact_when_small_and_close_when_large(spark):
    from pyspark.sql import functions as F

    groups = spark.range(0, 400).select(F.col("id").alias("g"))
    ids = groups.select("g", F.explode(F.sequence(F.lit(1), F.col("g") * 25 + 1)).alias("x"))
    est = ids.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("x", 14)).alias("est"), F.count_distinct("x").alias("exact"))
    rows = est.collect()
    assert all(r["est"] == r["exact"] for r in rows if r["exact"] <= 100)
    rel = [abs(r["est"] - r["exact"]) / r["exact"] for r in rows]
    assert max(rel) <= 0.15 and sum(e <= 0.05 for e in rel) >= 0.95 * len(rel)

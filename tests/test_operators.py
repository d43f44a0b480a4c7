"""Hand-computed cases for the series, calendar, statistics and ledger operators.

All inputs are small rows built here; they are made up for the tests.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcast import settings
from wardcast.functions.calendar import add_holiday_flags, calendar_parts, holiday_calendar
from wardcast.functions.stats import adjusted_skew, pearson
from wardcast.operators import revenue as rev
from wardcast.operators import diagnostics as dg
from wardcast.operators import profile
from wardcast.operators.features import volume_features
from wardcast.operators.series import (
    densify,
    exclude_category,
    extend_horizon,
    fill_forward_backward,
    horizon_rows,
    past_stat,
    slice_period,
    trailing_mean,
)
from wardcast.sources.tables import SCHEMAS

D = dt.date


def series_df(spark, values, start=D(2024, 1, 1), key=1):
    rows = [(key, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "facility_id bigint, date date, y double")


def test_exclude_category_keeps_nulls(spark):
    df = spark.createDataFrame([("A",), (None,), ("X",)], "specialty string")
    kept = sorted((r[0] or "") for r in exclude_category(df, "specialty", "X").collect())
    assert kept == ["", "A"]


def test_densify_zero_fill_and_missing(spark):
    daily = spark.createDataFrame([(1, D(2024, 1, 1), 2), (1, D(2024, 1, 3), 5)], "facility_id int, date date, n int")
    filled = [r["n"] for r in densify(daily, ["facility_id"], ["n"], fill=0).orderBy("date").collect()]
    open_ = [r["n"] for r in densify(daily, ["facility_id"], ["n"], fill=None).orderBy("date").collect()]
    assert filled == [2, 0, 5]
    assert open_ == [2, None, 5]


def test_rolling_statistics_need_full_frames(spark):
    df = series_df(spark, range(1, 9))
    out = df.select(
        "date",
        past_stat("y", 7, ["facility_id"], "mean").alias("pm"),
        past_stat("y", 7, ["facility_id"], "std").alias("ps"),
        trailing_mean("y", 7, ["facility_id"]).alias("ma"),
    ).orderBy("date").collect()
    assert all(r["pm"] is None for r in out[:7])
    assert out[7]["pm"] == pytest.approx(4.0)
    assert out[7]["ps"] == pytest.approx(2.160247, abs=1e-6)
    assert out[7]["ma"] == pytest.approx(5.0)


def test_single_pass_horizon_has_lags_only_where_history_reaches(spark):
    history = series_df(spark, [10 + (i % 7) for i in range(35)]).withColumnRenamed("y", "arrivals")
    facilities = spark.createDataFrame([(1, 9)], "facility_id bigint, location_id bigint")
    weather = spark.createDataFrame([], "location_id bigint, date date, " + ", ".join(f"{m} double" for m in settings.WEATHER_MEASURES))
    holidays = spark.createDataFrame([], "holiday_date date")
    m = volume_features(history, facilities, weather, holidays, horizon=7)
    future = m.where(F.col("arrivals").isNull()).orderBy("date").collect()
    assert len(future) == 7
    assert [r["lag_1d"] is not None for r in future] == [True] + [False] * 6
    assert [r["lag_2d"] is not None for r in future] == [True, True] + [False] * 5
    assert all(r["lag_7d"] is not None for r in future)
    assert [r["past_mean_7d"] is not None for r in future] == [True] + [False] * 6


def test_horizon_counts_from_as_of(spark):
    as_of = D(2024, 2, 10)
    history = series_df(spark, [1] * 20, start=as_of - dt.timedelta(days=22)).withColumnRenamed("y", "arrivals")
    rows = horizon_rows(extend_horizon(history, ["facility_id"], "arrivals", 7), ["facility_id"], as_of, 7).collect()
    assert sorted(r["horizon_days"] for r in rows) == [1, 2, 3, 4, 5]
    assert min(r["date"] for r in rows) == as_of


def test_calendar_parts_iso_week_and_weekday(spark):
    df = spark.createDataFrame([(D(2024, 12, 30),)], "date date").select(*calendar_parts("date"), F.dayofweek("date").alias("dow"))
    r = df.first()
    assert (r["year"], r["iso_week"], r["weekday"], r["dow"]) == (2024, 1, 0, 2)


def _rules(spark):
    rows = [
        (1, "new_year", "fixed", 1, 1, None, None, None, "national", False),
        (4, "good_friday", "easter", None, None, -2, None, None, "national", False),
        (12, "black_awareness", "fixed", 11, 20, None, 2024, None, "national", False),
        (2, "carnival_monday", "easter", None, None, -48, None, None, "national", True),
    ]
    return spark.createDataFrame(rows, SCHEMAS["holiday_rules"])


def test_holiday_rules_give_easter_dates_and_year_bounds(spark):
    cal = holiday_calendar(_rules(spark), 2023, 2026)
    good_friday = sorted(r[0] for r in cal.where("holiday_name = 'good_friday'").select("holiday_date").collect())
    assert good_friday == [D(2023, 4, 7), D(2024, 3, 29), D(2025, 4, 18), D(2026, 4, 3)]
    black = {r[0] for r in cal.where("holiday_name = 'black_awareness'").select("holiday_date").collect()}
    assert D(2023, 11, 20) not in black and D(2024, 11, 20) in black
    assert cal.where("holiday_name = 'carnival_monday'").count() == 0


def test_last_day_of_year_is_an_eve_thanks_to_padding(spark):
    cal = holiday_calendar(_rules(spark), 2023, 2025)
    days = spark.createDataFrame([(D(2024, 12, 30),), (D(2024, 12, 31),)], "date date")
    flags = {r["date"]: r["is_holiday_eve"] for r in add_holiday_flags(days, cal).collect()}
    assert flags == {D(2024, 12, 30): 0, D(2024, 12, 31): 1}


def test_fill_forward_then_backward(spark):
    df = series_df(spark, [None, 2, None, 4, None])
    out = [r["y"] for r in fill_forward_backward(df, ["facility_id"], ["y"]).orderBy("date").collect()]
    assert out == [2, 2, 2, 4, 4]


def test_acf_matches_hand_values(spark):
    arrays = dg.acf_arrays(series_df(spark, [1, 2, 3, 4, 5]), ["facility_id"], "y", lags=2).first()
    assert arrays["acf"][:3] == pytest.approx([1.0, 0.4, -0.1])


def test_pacf_matches_yule_walker_solve(spark):
    rng = np.random.default_rng(7)
    y = np.zeros(400)
    for t in range(2, 400):
        y[t] = 0.6 * y[t - 1] - 0.3 * y[t - 2] + rng.normal()
    arrays = dg.acf_arrays(series_df(spark, y.tolist()), ["facility_id"], "y", lags=10)
    got = [r["pacf"] for r in dg.pacf_rows(arrays, ["facility_id"]).orderBy("lag").collect()]
    r = np.array(arrays.first()["acf"])
    expected = []
    for k in range(1, 11):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        expected.append(np.linalg.solve(toeplitz, r[1:k + 1])[-1])
    assert got == pytest.approx(expected, abs=1e-10)


def test_quartiles_and_adjusted_skew(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 10)], "k int, y double")
    d = profile.describe(df.withColumn("date", F.lit(None)), ["k"], "y").first()
    assert (d["q25"], d["median"], d["q75"]) == pytest.approx((1.75, 2.5, 4.75))
    skew = df.groupBy("k").agg(adjusted_skew(F.col("y")).alias("s")).first()["s"]
    assert skew == pytest.approx(1.763633, abs=1e-6)
    flat = spark.createDataFrame([(1, 5.0)] * 4, "k int, y double").groupBy("k").agg(adjusted_skew(F.col("y")).alias("s"))
    assert flat.first()["s"] == 0.0


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 1.0, float(i)) for i in range(5)], "k int, a double, b double")
    assert df.groupBy("k").agg(pearson(F.col("a"), F.col("b")).alias("r")).first()["r"] is None


def _ledger_rows(spark, rows):
    full = []
    for fac, day, fc, actual in rows:
        full.append((fac, day, 1, 1, "m", "v1", fc, fc, fc, "{}", "h", dt.datetime(2024, 1, 1),
                     actual, None, None, None))
    return spark.createDataFrame(full, SCHEMAS["forecast_ledger"])


def test_robust_metrics_hand_case(spark, tmp_path):
    from decimal import Decimal as Dec

    from wardcast.plans import ledger as plan

    rows = [(1, D(2024, 1, i + 1), Dec(f), Dec(a)) for i, (a, f) in enumerate([("1", "11"), ("100", "110"), ("100", "80")])]
    base = tmp_path / "tables"
    _ledger_rows(spark, rows).write.parquet(str(base / "forecast_ledger.parquet"))
    r = plan.robust_error_metrics(spark, str(base)).first()
    assert r["median_ae"] == pytest.approx(10.0)
    assert r["filtered_mape"] == pytest.approx(15.0)


def test_decomposition_seasonal_sums_to_zero(spark):
    values = [10 + 3 * math.sin(2 * math.pi * i / 7) + (i % 3) for i in range(70)]
    dec = dg.decompose(series_df(spark, values), ["facility_id"], "y", 7)
    phases = {r["s"] for r in dec.select(F.round("seasonal", 9).alias("s")).collect()}
    assert len(phases) == 7 and sum(phases) == pytest.approx(0.0, abs=1e-9)
    assert dec.where(F.col("trend").isNull()).count() == 6


def test_slice_period_and_its_complement(spark):
    df = series_df(spark, range(10))
    inside = slice_period(df, D(2024, 1, 3), D(2024, 1, 5)).count()
    outside = slice_period(df, D(2024, 1, 3), D(2024, 1, 5), invert=True).count()
    assert (inside, outside) == (3, 7)


def test_series_do_not_affect_each_other(spark):
    one = series_df(spark, [5 + (i % 7) for i in range(40)], key=1).withColumnRenamed("y", "arrivals")
    two = series_df(spark, [50 + 3 * (i % 5) for i in range(30)], start=D(2024, 1, 10), key=2).withColumnRenamed("y", "arrivals")
    facilities = spark.createDataFrame([(1, 9), (2, 9)], "facility_id bigint, location_id bigint")
    weather = spark.createDataFrame([], "location_id bigint, date date, " + ", ".join(f"{m} double" for m in settings.WEATHER_MEASURES))
    holidays = spark.createDataFrame([], "holiday_date date")
    alone = volume_features(one, facilities, weather, holidays)
    together = volume_features(one.unionByName(two), facilities, weather, holidays).where("facility_id = 1")
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, together.collect()))


def test_items_are_dealt_over_tasks_of_bounded_size(spark):
    items = spark.range(1000).selectExpr("id % 900 as item_id", "1 as facility_id")
    dealt = rev.spread_items(items, ["facility_id"], rows_per_task=100)
    sizes = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows")).collect()
    assert len(sizes) == 10 and sum(r["rows"] for r in sizes) == 1000 and max(r["rows"] for r in sizes) < 200
    assert dealt.select("item_id", F.spark_partition_id()).distinct().count() == 900  # copies stay together

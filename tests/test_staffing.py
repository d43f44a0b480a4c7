"""Forecasts by hour and by specialty, and the report of a daily run."""

import datetime as dt
import unicodedata
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from wardcast.plans import staffing
from wardcast.plans.ledger import forecast_backfill, ingested_history
from wardcast.settings import VOLUME_FEATURES_V2
from wardcast.sources.ingest import quarantine

AS_OF, TEST_START, DAY = dt.date(2026, 4, 15), dt.date(2026, 3, 1), dt.timedelta(1)
TEST_DAYS = [TEST_START + i * DAY for i in range((AS_OF - TEST_START).days)]


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def history(spark, base):
    rows = ingested_history(spark, base).select("facility_id", "specialty", "arrived_at").collect()
    return [r for r in rows if r.arrived_at and r.arrived_at.date() < AS_OF]


def rmse(errors):
    return (sum(e * e for e in errors) / len(errors)) ** 0.5


def test_hourly_forecasts_beat_last_week(spark, base, history, tmp_path):
    seen = Counter((r.facility_id, r.arrived_at.date(), r.arrived_at.hour) for r in history if r.specialty != "Cardiologia")
    rows = staffing.hourly_arrivals_forecast(spark, base, str(tmp_path)).collect()
    facilities = {f for f, _, _ in seen}
    assert {(r.facility_id, r.target_date, r.hour) for r in rows} == {(f, AS_OF + d * DAY, h) for f in facilities for d in range(7) for h in range(24)}
    assert len(rows) == 168 * len(facilities)
    for r in rows:
        assert r.forecast >= 0 and r.baseline == seen[r.facility_id, r.target_date - 7 * DAY, r.hour]
        naive = [seen[r.facility_id, d, h] - seen[r.facility_id, d - 7 * DAY, h] for d in TEST_DAYS for h in range(24)]
        assert r.baseline_rmse == pytest.approx(rmse(naive))
    assert sum(r.test_rmse for r in rows) < sum(r.baseline_rmse for r in rows)
    assert PipelineModel.load(f"{tmp_path}/model").stages[-1].coefficients.size == len(staffing.FEATURES)


def test_specialty_forecasts_unite_spellings_and_beat_last_week(spark, base, history, tmp_path):
    plain = lambda s: unicodedata.normalize("NFC", (s or "").strip().lower())
    seen = Counter((r.facility_id, plain(r.specialty), r.arrived_at.date()) for r in history if plain(r.specialty) not in ("", "cardiologia"))
    rows = staffing.daily_arrivals_by_specialty_forecast(spark, base, str(tmp_path)).collect()
    series = {k[:2] for k in seen}
    assert Counter((r.facility_id, r.specialty) for r in rows) == dict.fromkeys(series, 7)
    for r in rows:
        key = r.facility_id, r.specialty
        assert r.target_date == AS_OF + (r.horizon_days - 1) * DAY and r.baseline == seen[(*key, r.target_date - 7 * DAY)]
        assert r.forecast >= 0 and r.upper_bound - r.forecast == pytest.approx(r.test_mae) == r.forecast - r.lower_bound
        assert r.baseline_rmse == pytest.approx(rmse([seen[(*key, d)] - seen[(*key, d - 7 * DAY)] for d in TEST_DAYS]))
    assert sum(r.test_rmse for r in rows) < sum(r.baseline_rmse for r in rows)


def test_features_are_a_week_old(spark, base):
    days = spark.range(200).select(F.lit(1).alias("k"), F.date_add(F.lit(dt.date(2025, 1, 1)), F.col("id").cast("int")).alias("date"), F.col("id").alias("arrivals"))
    calendar = spark.createDataFrame([(dt.date(2025, 6, 1),)], "holiday_date date")
    rows = {r.arrivals: r for r in staffing.week_old_features(days, ["k"], calendar).collect()}
    last = rows[150]
    assert (last.lag_7d, last.weekday_mean_4w, last.mean_28d, last.mean_91d) == (143, 132.5, 129.5, 98)
    assert last.weekday_mean_13w == 150 - 49 and last.is_holiday_eve_level == 98 and last.is_holiday_level == 0
    assert not rows[27].complete and rows[28].complete and rows[3].lag_7d == 0

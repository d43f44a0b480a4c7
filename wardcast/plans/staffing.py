"""Forecasts for staffing plans: arrivals by hour and by specialty over the coming week.

Each job forecasts many short series with one linear model. Every input is at least seven days old
when the forecast day begins. So one model serves all seven days, and its error on the test days
holds for each of them.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.calendar import add_holiday_flags
from wardcast.models.forecaster import score
from wardcast.models.linear import fit_linear
from wardcast.operators.series import series_window
from wardcast.plans.arrivals import counted_arrivals
from wardcast.plans.calendar_weather import holidays
from wardcast.plans.ledger import ingested_history
from wardcast.session import run_folder, stored

TEST_START = settings.VOLUME_V1_CUTOFFS[1] + dt.timedelta(days=1)
DAYS = 7
LEVELS = ["lag_7d", "weekday_mean_4w", "weekday_mean_13w", "mean_28d", "mean_91d"]
FEATURES = LEVELS + [f"{flag}_level" for flag in settings.HOLIDAY_FEATURES]


def week_old_features(series: DataFrame, keys: Sequence[str], calendar: DataFrame) -> DataFrame:
    """``series`` (keys, date, arrivals; no gaps) with levels that are known a week before each date,
    and its usual level on holidays, their eves and the days after. ``complete`` marks rows with
    four weeks of history; means over fewer days use those there are."""
    weekly = Window.partitionBy(*keys, F.weekday("date")).orderBy("date")
    past = lambda days: F.avg("arrivals").over(series_window(keys).rowsBetween(-DAYS - days + 1, -DAYS))
    levels = series.select(
        *keys, "date", "arrivals",
        F.lag("arrivals").over(weekly).alias("lag_7d"), F.lag("arrivals", 4).over(weekly).isNotNull().alias("complete"),
        F.avg("arrivals").over(weekly.rowsBetween(-4, -1)).alias("weekday_mean_4w"),
        F.avg("arrivals").over(weekly.rowsBetween(-13, -1)).alias("weekday_mean_13w"),
        past(28).alias("mean_28d"), past(91).alias("mean_91d"),
    ).fillna(0, subset=LEVELS)
    flagged = add_holiday_flags(levels, calendar)
    return flagged.select(*levels.columns, *[(F.col(c) * F.col("mean_91d")).alias(f"{c}_level") for c in settings.HOLIDAY_FEATURES])


def forecast_week(series: DataFrame, keys: Sequence[str], per: Sequence[str], calendar: DataFrame, as_of, test_start, model_path: str) -> DataFrame:
    """Forecasts from ``as_of`` on, beside last week's arrivals and the errors ``per`` some of the
    keys on the test days. The model learns from days before ``test_start`` and is saved."""
    rows = stored(week_old_features(series, keys, calendar), "staffing_features")
    # Counts vary with their mean, so busy series say less per row.
    train = rows.where(F.col("complete") & (F.col("date") < F.lit(test_start))).withColumn("weight", 1 / (1 + F.col("mean_91d")))
    model = fit_linear(train, FEATURES, "arrivals", "weight")
    model.save(model_path)
    recent = rows.where(F.col("date") >= F.lit(test_start))
    scored = score(model, recent, FEATURES, [*keys, "date", "arrivals", "lag_7d"]).withColumn("forecast", F.greatest("prediction", F.lit(0.0)))
    error, naive = F.col("arrivals") - F.col("forecast"), F.col("arrivals") - F.col("lag_7d")
    errors = scored.where(F.col("date") < F.lit(as_of)).groupBy(*per).agg(
        F.avg(F.abs(error)).alias("test_mae"), F.sqrt(F.avg(error * error)).alias("test_rmse"), F.sqrt(F.avg(naive * naive)).alias("baseline_rmse")
    )
    ahead = scored.where(F.col("date") >= F.lit(as_of)).select(*keys, F.col("date").alias("target_date"), "forecast", F.col("lag_7d").alias("baseline"))
    return ahead.join(errors, list(per))


def _days(counts: DataFrame, keys: Sequence[str], as_of, test_start) -> DataFrame:
    """Every date of each series, from its first one or the first test day to the last forecast day."""
    first = counts.groupBy(*keys).agg(F.least(F.min("date"), F.lit(test_start)).alias("first"))
    return first.select(*keys, F.explode(F.sequence("first", F.date_add(F.lit(as_of), DAYS - 1))).alias("date"))


def _filled(days: DataFrame, counts: DataFrame, on: Sequence[str], as_of) -> DataFrame:
    """Counts on all ``days``: 0 where there were no arrivals, missing from ``as_of`` on."""
    return days.join(counts, list(on), "left").withColumn("arrivals", F.when(F.col("date") < F.lit(as_of), F.coalesce("arrivals", F.lit(0))))


def hourly_arrivals_forecast(spark: SparkSession, base: str, root: str | None = None, as_of=settings.AS_OF, test_start=TEST_START) -> DataFrame:
    """Arrivals per facility and hour over the next seven days, for staffing the daily peaks.

    The retired specialty is left out, and so are arrivals without a facility. The fitted model is
    saved as ``model`` below ``root``."""
    root = root or run_folder(spark, "hourly_arrivals_forecast")
    arrivals = counted_arrivals(ingested_history(spark, base), as_of).where(F.col("facility_id").isNotNull())
    on = ["facility_id", "date", "hour"]
    counts = stored(
        arrivals.groupBy("facility_id", F.to_date("arrived_at").alias("date"), F.hour("arrived_at").alias("hour")).agg(F.count("*").alias("arrivals")),
        "hourly_counts",
    )
    days = _days(counts, ["facility_id"], as_of, test_start).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    found = forecast_week(
        _filled(days, counts, on, as_of), ["facility_id", "hour"], ["facility_id"], holidays(spark, base), as_of, test_start, f"{root}/model"
    )
    return found.select("facility_id", "target_date", "hour", "forecast", "baseline", "test_rmse", "baseline_rmse")


def specialty_name(name: Column) -> Column:
    """One spelling for names that differ in case, outer white space or the composition of accents."""

    @F.arrow_udf("string")
    def plain(names: pa.Array) -> pa.Array:
        coded = names.dictionary_encode()  # few names stand for many rows
        spelled = [unicodedata.normalize("NFC", s.strip().lower()) for s in coded.dictionary.to_pylist()]
        return pa.array(spelled, pa.string()).take(coded.indices)

    return plain(name)


def daily_arrivals_by_specialty_forecast(
    spark: SparkSession, base: str, root: str | None = None, as_of=settings.AS_OF, test_start=TEST_START
) -> DataFrame:
    """Arrivals per facility and specialty over the next seven days, with a band of the series' test
    error, for staffing by specialty.

    Arrivals without a facility or specialty and those of the retired one are left out. The fitted
    model is saved as ``model`` below ``root``."""
    root = root or run_folder(spark, "daily_arrivals_by_specialty_forecast")
    arrivals = counted_arrivals(ingested_history(spark, base), as_of, None).where(F.col("facility_id").isNotNull() & F.col("specialty").isNotNull())
    keys = ["facility_id", "specialty"]
    # Names are unified after counting, once for each spelling and day.
    spelled = arrivals.groupBy(*keys, F.to_date("arrived_at").alias("date")).agg(F.count("*").alias("arrivals"))
    counts = stored(
        spelled.withColumn("specialty", specialty_name(F.col("specialty")))
        .where(~F.col("specialty").isin("", settings.RETIRED_SPECIALTY.lower())).groupBy(*keys, "date").agg(F.sum("arrivals").alias("arrivals")),
        "specialty_counts",
    )
    series = _filled(_days(counts, keys, as_of, test_start), counts, [*keys, "date"], as_of)
    found = forecast_week(series, keys, keys, holidays(spark, base), as_of, test_start, f"{root}/model")
    return found.select(
        *keys, "target_date", (F.date_diff("target_date", F.lit(as_of)) + 1).alias("horizon_days"), "forecast",
        (F.col("forecast") - F.col("test_mae")).alias("lower_bound"), (F.col("forecast") + F.col("test_mae")).alias("upper_bound"),
        "baseline", "test_mae", "test_rmse", "baseline_rmse",
    )

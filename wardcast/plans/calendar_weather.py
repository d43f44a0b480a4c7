"""Jobs that build the covariates and the feature matrices: holidays, weather, enriched series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions import calendar as cal
from wardcast.operators.features import (
    attach_weather,
    revenue_features_long,
    revenue_features_wide,
    volume_features,
)
from wardcast.operators.series import daily_counts, densify, drop_last_day, fill_forward_backward
from wardcast.plans.arrivals import arrival_series, counted_arrivals
from wardcast.session import run_folder
from wardcast.sources import weather as wx
from wardcast.sources.snapshot import read_snapshot, write_snapshot
from wardcast.sources.tables import read_table
from wardcast.operators.revenue import revenue_panel


def holidays(spark: SparkSession, base: str, include_optional: bool = False) -> DataFrame:
    return cal.holiday_calendar(read_table(spark, base, "holiday_rules"), include_optional=include_optional)


def holiday_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Dated holidays for 2022-2027 generated from the rule table (optional days left out)."""
    return holidays(spark, base)


def daily_weather(spark: SparkSession, base: str) -> DataFrame:
    """Decoded weather, one winning payload per location and day."""
    return wx.weather_daily(wx.decode_weather(read_table(spark, base, "weather_payloads")))


def weather_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Decode landed payloads into the daily weather table and publish it as a new snapshot.

    Failed and unparsable payloads go to a quarantine snapshot with their reason; the daily
    table replaces the previous one only after its write succeeded.
    """
    root = root or run_folder(spark, "weather_refresh")
    payloads = read_table(spark, base, "weather_payloads")
    write_snapshot(wx.quarantined(payloads), root, "weather_quarantine")
    write_snapshot(wx.weather_daily(wx.decode_weather(payloads)), root, "weather_daily")
    return read_snapshot(spark, root, "weather_daily")


def weather_refresh_ranges(spark: SparkSession, base: str, as_of=settings.AS_OF) -> DataFrame:
    """Per weather location, the archive days still to fetch and the forecast range from today."""
    decoded = wx.decode_weather(read_table(spark, base, "weather_payloads"))
    return wx.refresh_ranges(decoded, read_table(spark, base, "facilities"), as_of)


def enriched_series(spark: SparkSession, base: str, as_of=settings.AS_OF) -> DataFrame:
    """Daily arrivals of every specialty before ``as_of``, each facility's last (partial) day
    dropped, gaps left NULL, with the outbreak flag, three holiday flags and observed weather."""
    arrivals = counted_arrivals(read_table(spark, base, "arrivals"), as_of, retired=None)
    counts = drop_last_day(daily_counts(arrivals.select("facility_id", "arrived_at"), ["facility_id"], "arrived_at"), ["facility_id"])
    series = densify(counts, ["facility_id"], ["arrivals"], fill=None)
    series = cal.add_holiday_flags(series, holidays(spark, base))
    series = attach_weather(series, read_table(spark, base, "facilities"), daily_weather(spark, base), keep_source=True)
    return series.select(
        "facility_id", "date", "arrivals",
        cal.interval_flag("date", settings.OUTBREAK_START, settings.OUTBREAK_END).alias("flag_outbreak"),
        *[F.col(c).cast("int").alias(c) for c in settings.HOLIDAY_FEATURES],
        *settings.WEATHER_MEASURES,
        F.col("source").alias("weather_source"),
    )


def enriched_daily_series(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The enriched daily series, written as the analysis and training snapshot."""
    root = root or run_folder(spark, "enriched_daily_series")
    write_snapshot(enriched_series(spark, base), root, "enriched_daily_series")
    return read_snapshot(spark, root, "enriched_daily_series")


def filled_weather(series: DataFrame, facilities: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather on each facility's series dates, filled forward then backward within those dates."""
    aligned = attach_weather(series.select("facility_id", "date"), facilities, weather)
    return fill_forward_backward(aligned, ["facility_id"], settings.WEATHER_MEASURES)


def covariate_fill(spark: SparkSession, base: str) -> DataFrame:
    """Weather aligned to each facility's arrival-series dates and filled forward, then backward."""
    series = arrival_series(read_table(spark, base, "arrivals"))
    filled = filled_weather(series, read_table(spark, base, "facilities"), daily_weather(spark, base))
    return filled.select("facility_id", "date", *settings.WEATHER_MEASURES)


def volume_matrix(spark: SparkSession, base: str, history: DataFrame | None = None, horizon: int = 7) -> DataFrame:
    history = history if history is not None else arrival_series(read_table(spark, base, "arrivals"))
    return volume_features(
        history, read_table(spark, base, "facilities"), daily_weather(spark, base), holidays(spark, base), horizon
    )


def volume_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The 34 volume-model features per facility and day over history and the next seven days."""
    return volume_matrix(spark, base)


def revenue_matrix_wide(spark: SparkSession, base: str) -> DataFrame:
    panel = revenue_panel(read_table(spark, base, "billing_items"))
    return revenue_features_wide(panel, read_table(spark, base, "facilities"), daily_weather(spark, base), holidays(spark, base))


def revenue_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Per-segment revenue features (26 shared plus the segment's lags and past means), long form."""
    return revenue_features_long(revenue_matrix_wide(spark, base))

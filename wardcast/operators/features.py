"""Model features computed the same way for training and serving.

All history features are windows over one series ordered by date, added in a single
``select`` so Spark sorts each series once for every lag and rolling statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.calendar import add_holiday_flags, calendar_parts, interval_flag, step_flag
from wardcast.operators.series import extend_horizon, lag_col, past_stat


def attach_weather(series: DataFrame, facilities: DataFrame, weather: DataFrame, keep_source: bool = False) -> DataFrame:
    """Left-join daily weather onto a (facility_id, date) series.

    ``weather`` is keyed by ``location_id`` (joined through each facility's location) or, when
    it already carries ``facility_id`` (e.g. filled per facility), by facility directly.
    """
    cols = list(settings.WEATHER_MEASURES) + (["source"] if keep_source else [])
    if "facility_id" in weather.columns:
        return series.join(weather.select("facility_id", "date", *cols), ["facility_id", "date"], "left")
    loc = facilities.select("facility_id", "location_id")
    w = weather.select("location_id", "date", *cols)
    return series.join(loc, "facility_id", "left").join(w, ["location_id", "date"], "left").drop("location_id")


def volume_features(
    history: DataFrame,
    facilities: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    horizon: int = 7,
    target: str = "arrivals",
) -> DataFrame:
    """The volume feature matrix: history rows plus ``horizon`` future dates per facility, with
    the 34 features in model order. Weather is used as given (fill it first if wanted)."""
    keys = ["facility_id"]
    rows = history.select("facility_id", "date", F.col(target).cast("double").alias("arrivals"))
    if horizon:
        rows = extend_horizon(rows, keys, "arrivals", horizon)
    rows = add_holiday_flags(rows, holidays)
    rows = attach_weather(rows, facilities, weather)
    history_cols = [
        lag_col("arrivals", 1, keys).alias("lag_1d"),
        lag_col("arrivals", 2, keys).alias("lag_2d"),
        lag_col("arrivals", 7, keys).alias("lag_7d"),
        lag_col("arrivals", 14, keys).alias("lag_14d"),
        past_stat("arrivals", 7, keys, "mean").alias("past_mean_7d"),
        past_stat("arrivals", 28, keys, "mean").alias("past_mean_28d"),
        past_stat("arrivals", 7, keys, "std").alias("past_std_7d"),
    ]
    return rows.select(
        "facility_id", "date", "arrivals",
        *calendar_parts("date"),
        *[F.col(c).cast("int").alias(c) for c in settings.HOLIDAY_FEATURES],
        interval_flag("date", settings.OUTBREAK_START, settings.OUTBREAK_END).alias("flag_outbreak"),
        step_flag("date", settings.CHANGE_DATE).alias("flag_specialty_retired"),
        *[F.col(c).cast("double").alias(c) for c in settings.WEATHER_MEASURES],
        *history_cols,
    )


def features_as_of(matrix: DataFrame, first_origin, horizon: int = 7) -> DataFrame:
    """Feature rows as they stood on each morning a day was forecast from.

    A day is forecast from ``horizon`` mornings, its own being ``horizon_days`` 1. Arrivals from
    that morning (``origin``) on were unknown then, so features that need them are missing. Origins
    are the days of the series from ``first_origin`` on. ``week_before`` keeps the arrivals seven
    days earlier.
    """
    ahead = F.col("horizon_days")
    known = {f"lag_{k}d": ahead <= k for k in (1, 2, 7, 14)}
    known |= dict.fromkeys(("past_mean_7d", "past_mean_28d", "past_std_7d"), ahead == 1)
    first = F.min("date").over(Window.partitionBy("facility_id"))
    rows = matrix.select("*", first.alias("_first"), F.col("lag_7d").alias("week_before"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_days"))
    rows = rows.withColumn("origin", F.date_sub("date", ahead - 1)).where((F.col("origin") >= F.lit(first_origin)) & (F.col("origin") >= F.col("_first")))
    return rows.withColumns({c: F.when(seen, F.col(c)) for c, seen in known.items()}).drop("_first")


def revenue_feature_names(segment: str) -> list[str]:
    """Shared features followed by the segment's own lags and past means."""
    own = []
    for measure, (lags, means) in settings.REVENUE_SEGMENT_SPECS[segment].items():
        own += [f"{measure}_lag_{k}d" for k in lags] + [f"{measure}_mean_{n}d" for n in means]
    return list(settings.REVENUE_SHARED_FEATURES) + own


def revenue_features_wide(panel: DataFrame, facilities: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Panel rows with the shared features and every segment-specific history column.

    Columns a segment does not use are still computed (one window pass serves all segments);
    ``revenue_features_long`` keeps each segment's own. Outpatient keeps only days with
    revenue, removed after the lags were taken, and future days, whose total is missing.
    """
    keys = ["facility_id", "segment"]
    rows = add_holiday_flags(panel, holidays)
    rows = attach_weather(rows, facilities, weather)
    needed: dict[str, tuple[set, set]] = {}
    for spec in settings.REVENUE_SEGMENT_SPECS.values():
        for measure, (lags, means) in spec.items():
            lag_set, mean_set = needed.setdefault(measure, (set(), set()))
            lag_set.update(lags)
            mean_set.update(means)
    hist = []
    for measure, (lags, means) in sorted(needed.items()):
        src = f"_{measure}"
        hist += [lag_col(src, k, keys).alias(f"{measure}_lag_{k}d") for k in sorted(lags)]
        hist += [past_stat(src, n, keys, "mean").alias(f"{measure}_mean_{n}d") for n in sorted(means)]
    measures = sorted(needed)
    base = rows.select(
        "*", *[F.col(m).cast("double").alias(f"_{m}") for m in measures]
    )
    wide = base.select(
        "facility_id", "segment", "date", F.col("total").cast("double").alias("target"),
        *calendar_parts("date"),
        *[F.col(c).cast("int").alias(c) for c in settings.HOLIDAY_FEATURES],
        step_flag("date", settings.CHANGE_DATE).alias("flag_specialty_retired"),
        *[F.col(c).cast("double").alias(c) for c in settings.WEATHER_MEASURES],
        *hist,
    )
    active = F.lit(False)
    for s in settings.ACTIVE_DAY_SEGMENTS:
        active = active | (F.col("segment") == s)
    return wide.where(~active | (F.col("target") > 0) | F.col("target").isNull())


def revenue_features_long(wide: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """One row per (facility, segment, date, feature) holding only the segment's own features."""
    segments = list(segments or settings.REVENUE_SEGMENT_SPECS)
    per_segment = [
        F.when(
            F.col("segment") == s,
            F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in revenue_feature_names(s)]),
        )
        for s in segments
    ]
    return wide.select(
        "facility_id", "segment", "date", "target", F.explode(F.coalesce(*per_segment)).alias("f")
    ).select("facility_id", "segment", "date", "target", "f.feature", "f.value")

"""Diagnostics of the enriched arrival series: flags, day types, events, decomposition, ACF/PACF,
correlations, and the chronological split report of the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.calendar import day_type
from wardcast.operators import diagnostics as dg
from wardcast.operators.series import slice_period
from wardcast.plans.calendar_weather import enriched_series, volume_matrix

KEYS = ["facility_id"]
FLAGS = ["flag_outbreak", "is_holiday", "is_holiday_eve", "is_after_holiday"]


def flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Days with each calendar flag set, and days left without weather or target, per facility."""
    s = enriched_series(spark, base)
    items = (
        [(c, "flag", F.sum(F.col(c))) for c in FLAGS]
        + [(c, "missing_weather", F.count_if(F.col(c).isNull())) for c in settings.WEATHER_MEASURES]
        + [("arrivals", "missing_target", F.count_if(F.col("arrivals").isNull()))]
    )
    wide = s.groupBy(*KEYS).agg(*[agg.cast("bigint").alias(f"_{i}") for i, (_, _, agg) in enumerate(items)])
    structs = [F.struct(F.lit(n).alias("name"), F.lit(k).alias("kind"), F.col(f"_{i}").alias("days")) for i, (n, k, _) in enumerate(items)]
    return wide.select(*KEYS, F.explode(F.array(*structs)).alias("x")).select(*KEYS, "x.name", "x.kind", "x.days")


def day_type_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily arrival statistics by exclusive day type (holiday, weekend, workday) outside the outbreak."""
    s = enriched_series(spark, base).where((F.col("flag_outbreak") == 0) & F.col("arrivals").isNotNull())
    s = s.withColumn("day_type", day_type(F.col("is_holiday") == 1, F.col("date")))
    v = F.col("arrivals").cast("double")
    return s.groupBy(*KEYS, "day_type").agg(
        F.count(F.lit(1)).alias("days"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min("arrivals").alias("min"), F.max("arrivals").alias("max"),
    )


def outbreak_impact(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals inside the outbreak windows against the rest of history: mean, peak, trough, excess."""
    s = enriched_series(spark, base).where(F.col("arrivals").isNotNull())
    windows = F.array(
        F.struct(F.lit("zoom").alias("event_window"), F.lit(settings.OUTBREAK_ZOOM_START).alias("_s"), F.lit(settings.OUTBREAK_ZOOM_END).alias("_e")),
        F.struct(F.lit("flag").alias("event_window"), F.lit(settings.OUTBREAK_START).alias("_s"), F.lit(settings.OUTBREAK_END).alias("_e")),
    )
    x = s.select(*KEYS, "date", "arrivals", F.explode(windows).alias("w")).select(*KEYS, "date", "arrivals", "w.*")
    inside = F.col("date").between(F.col("_s"), F.col("_e"))
    v = F.col("arrivals").cast("double")
    agg = x.groupBy(*KEYS, "event_window").agg(
        F.count_if(inside).alias("days"),
        F.avg(F.when(inside, v)).alias("mean_in"),
        F.max(F.when(inside, F.col("arrivals"))).alias("max_in"),
        F.min(F.when(inside, F.struct((-F.col("arrivals")).alias("a"), F.col("date").alias("d"))))["d"].alias("max_date"),
        F.min(F.when(inside, F.col("arrivals"))).alias("min_in"),
        F.min(F.when(inside, F.struct(F.col("arrivals").alias("a"), F.col("date").alias("d"))))["d"].alias("min_date"),
        F.avg(F.when(~inside, v)).alias("mean_out"),
    ).where(F.col("days") > 0)
    return agg.select(
        *KEYS, "event_window", "days", "mean_in", "max_in", "max_date", "min_in", "min_date", "mean_out",
        (F.col("mean_in") - F.col("mean_out")).alias("excess"),
        F.when(F.col("mean_out") != 0, (F.col("mean_in") / F.col("mean_out") - 1) * 100).alias("excess_pct"),
    )


def _target_series(spark: SparkSession, base: str, cut_outbreak: bool) -> DataFrame:
    s = enriched_series(spark, base).select(*KEYS, "date", F.coalesce(F.col("arrivals").cast("double"), F.lit(0.0)).alias("y"))
    if cut_outbreak:
        s = slice_period(s, settings.OUTBREAK_START, settings.OUTBREAK_END, invert=True)
    return s


def seasonal_decomposition(spark: SparkSession, base: str) -> DataFrame:
    """Additive weekly decomposition of each facility's daily arrivals (NULL read as 0)."""
    return dg.decompose(_target_series(spark, base, False), KEYS, "y", 7)


def decomposition_summary(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal amplitude, trend spread and residual spread of each facility's decomposition."""
    return dg.decomposition_summary(seasonal_decomposition(spark, base), KEYS)


def autocorrelation(spark: SparkSession, base: str, lags: int = 30) -> DataFrame:
    """ACF of daily arrivals at lags 0..30 with its 95% band, outbreak days cut out."""
    return dg.acf_rows(dg.acf_arrays(_target_series(spark, base, True), KEYS, "y", lags), KEYS)


def partial_autocorrelation(spark: SparkSession, base: str, lags: int = 30) -> DataFrame:
    """PACF at lags 1..30 by the Durbin-Levinson recursion over the ACF, with band 1.96 / sqrt(n)."""
    out = dg.pacf_rows(dg.acf_arrays(_target_series(spark, base, True), KEYS, "y", lags), KEYS)
    return out.select(*KEYS, "lag", "pacf", "band")


VARIABLES = ["arrivals"] + list(settings.WEATHER_MEASURES)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations between daily arrivals and the eight weather measures, pairwise complete."""
    return dg.correlation_pairs(enriched_series(spark, base), KEYS, VARIABLES)


def weather_correlation_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Weather measures ranked by absolute correlation with arrivals outside the outbreak."""
    s = enriched_series(spark, base).where(F.col("flag_outbreak") == 0)
    pairs = dg.correlation_pairs(s, KEYS, VARIABLES).where(F.col("var_a") == "arrivals")
    strength = (
        F.when(F.abs("r") > 0.3, F.lit("strong")).when(F.abs("r") > 0.15, F.lit("moderate")).otherwise(F.lit("weak"))
    )
    w = Window.partitionBy(*KEYS).orderBy(F.desc_nulls_last(F.abs("r")), F.asc("var_b"))
    return pairs.select(*KEYS, F.col("var_b").alias("measure"), "r", strength.alias("strength"), F.row_number().over(w).alias("rank"))


def split_label(date: F.Column, cutoffs) -> F.Column:
    train_end, valid_end = cutoffs
    return F.when(date <= F.lit(train_end), F.lit("train")).when(date <= F.lit(valid_end), F.lit("validation")).otherwise(F.lit("test"))


def time_split_report(spark: SparkSession, base: str, cutoffs=settings.VOLUME_V1_CUTOFFS) -> DataFrame:
    """Size, span and share of the chronological splits of the complete feature rows per facility."""
    m = volume_matrix(spark, base).dropna(subset=["arrivals", *settings.VOLUME_FEATURES_V2])
    m = m.withColumn("split", split_label(F.col("date"), cutoffs))
    agg = m.groupBy(*KEYS, "split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    share = F.round(F.col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy(*KEYS)), 1)
    return agg.withColumn("share_pct", share.cast("double"))

"""Profiles of facts and daily series: coverage, fill rates, gaps, outliers, shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.operators.series import date_spine
from wardcast.session import stored


def coverage(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows, first and last timestamp, whole days elapsed and rows per elapsed day."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("first_arrival"),
        F.max(ts).alias("last_arrival"),
    )
    days = F.timestamp_diff("DAY", F.col("first_arrival"), F.col("last_arrival"))
    return agg.select(
        *keys, "rows", "first_arrival", "last_arrival",
        days.cast("bigint").alias("days_elapsed"),
        F.try_divide(F.col("rows").cast("double"), days.cast("double")).alias("rows_per_day"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: non-null count, percent filled (1 decimal) and exact distinct non-null values,
    ranked by fill rate (ties by name)."""
    # Pairs of column and value are counted where they are read; only distinct ones are shuffled.
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
    counts = df.select(pairs).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    long = counts.groupBy("column_name").agg(
        F.sum("n").alias("_n"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
        F.count("value").alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    long = names.join(long, "column_name", "left").fillna(0, subset=["_n", "non_null", "distinct_values"])
    pct = F.round(F.try_divide(F.col("non_null") * 100.0, F.col("_n")), 1)
    ranked = long.withColumn("pct_filled", pct)
    w = Window.orderBy(F.desc_nulls_last("pct_filled"), F.asc("column_name"))
    return ranked.select(
        "column_name", "non_null", "pct_filled", "distinct_values", F.row_number().over(w).alias("rank")
    )


def exact_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys, median``: the exact median of each group, without one task holding a group's values.

    A sketch first names a narrow range around the middle; only the values within it are put in
    order, after counting the ones below.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    around = F.percentile_approx("v", [0.49, 0.51], 10_000)
    middle = rows.groupBy(*keys).agg(F.count("*").alias("n"), around.alias("around"))
    low, high = F.col("around")[0], F.col("around")[1]
    # All values below the range count as one.
    near = rows.join(middle, list(keys)).where(F.col("v") <= high).withColumn("v", F.when(F.col("v") >= low, F.col("v")))
    counts = near.groupBy(*keys, "n", "v").agg(F.count("*").alias("held"))
    upto = F.sum("held").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("v")))
    places = counts.withColumn("upto", upto)
    first, second = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("held") < place)
    return places.groupBy(*keys).agg(
        (F.max(F.when(holds(first), F.col("v"))) * 0.5 + F.max(F.when(holds(second), F.col("v"))) * 0.5).alias("median")
    )


def describe(series: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, NULL count, mean, sample std, min, exact quartiles and max of a daily series."""
    v = F.col(value).cast("double")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col(value).isNull()).alias("nulls"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    ).select(
        *keys, "days", "nulls", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max",
    )


def gap_report(daily: DataFrame, keys: Sequence[str], first_n: int = 20) -> DataFrame:
    """Days in range, days with rows, days without, and the earliest ``first_n`` missing days."""
    bounds = daily.groupBy(*keys).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.count(F.lit(1)).alias("days_with_rows")
    )
    gaps = date_spine(bounds, keys).join(daily.select(*keys, "date"), [*keys, "date"], "left_anti")
    w = Window.partitionBy(*keys).orderBy("date")
    first_gaps = (
        gaps.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= first_n)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("date")).alias("first_gaps"))
    )
    days_in_range = F.datediff("last", "first") + 1
    return bounds.join(first_gaps, list(keys), "left").select(
        *keys,
        days_in_range.cast("bigint").alias("days_in_range"),
        F.col("days_with_rows"),
        (days_in_range - F.col("days_with_rows")).cast("bigint").alias("days_without"),
        F.coalesce(F.col("first_gaps"), F.array().cast("array<date>")).alias("first_gaps"),
    )


def sigma_anomalies(series: DataFrame, keys: Sequence[str], value: str, k: float = 3.0, top: int = 10) -> DataFrame:
    """Days above mean + k sample std of their series, the ``top`` largest first."""
    w_all = Window.partitionBy(*keys)
    scored = series.withColumn(
        "threshold", F.avg(F.col(value).cast("double")).over(w_all) + k * F.stddev_samp(F.col(value).cast("double")).over(w_all)
    ).where(F.col(value) > F.col("threshold"))
    w = Window.partitionBy(*keys).orderBy(F.desc(value), F.asc("date"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(*keys, "rank", "date", value, "threshold")
    )


def busiest_quietest(counts: DataFrame, keys: Sequence[str], label: str, value: str = "rows") -> DataFrame:
    """Flag the label with the largest and the smallest value per key; ties to the lower label."""
    w_hi = Window.partitionBy(*keys).orderBy(F.desc(value), F.asc(label))
    w_lo = Window.partitionBy(*keys).orderBy(F.asc(value), F.asc(label))
    return counts.withColumn("is_busiest", F.row_number().over(w_hi) == 1).withColumn(
        "is_quietest", F.row_number().over(w_lo) == 1
    )


def weekday_name(weekday0: str) -> F.Column:
    """English day name of a 0 = Monday weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in settings.WEEKDAY_NAMES]), F.col(weekday0) + 1)


def category_day_matrix(
    facts: DataFrame, keys: Sequence[str], ts: str, category: str, days: int = 180
) -> DataFrame:
    """Rows per (keys, date, category) over each key's last ``days`` days, zero-filled across the
    observed dates and categories of that key; NULL categories are dropped.

    The window is ``ts >= max(ts) - days`` at timestamp precision. Where the earliest window begins
    is found first and pushed into the scan, and the counts are stored before the grid is built.
    """
    latest = stored(facts.groupBy(*keys).agg(F.max(ts).alias("_latest")), "latest_rows")
    start = latest.agg(F.min(F.col("_latest") - F.expr(f"INTERVAL {int(days)} DAYS"))).first()[0]
    recent = (
        facts.where(F.col(ts) >= F.lit(start).cast(facts.schema[ts].dataType)).join(latest, list(keys))
        .where(F.col(ts) >= F.col("_latest") - F.expr(f"INTERVAL {int(days)} DAYS"))
        .where(F.col(category).isNotNull())
        .select(*keys, F.to_date(ts).alias("date"), F.col(category))
    )
    counts = stored(recent.groupBy(*keys, "date", category).agg(F.count(F.lit(1)).alias("rows")), "category_days")
    dates = counts.select(*keys, "date").distinct()
    cats = counts.select(*keys, category).distinct()
    grid = dates.join(cats, list(keys))
    return grid.join(counts, [*keys, "date", category], "left").fillna(0, subset=["rows"])


def discontinued(matrix: DataFrame, keys: Sequence[str], category: str, edge: int = 30, min_volume: int = 50) -> DataFrame:
    """Categories with more than ``min_volume`` rows over the first ``edge`` observed dates and
    none over the last ``edge``, with their last active date."""
    dates = matrix.select(*keys, "date").distinct()
    w_up = Window.partitionBy(*keys).orderBy("date")
    w_down = Window.partitionBy(*keys).orderBy(F.desc("date"))
    ranked = dates.select(
        *keys, "date",
        (F.row_number().over(w_up) <= edge).alias("_first"),
        (F.row_number().over(w_down) <= edge).alias("_last"),
    )
    m = matrix.join(ranked, [*keys, "date"])
    agg = m.groupBy(*keys, category).agg(
        F.sum(F.when(F.col("_first"), F.col("rows")).otherwise(0)).alias("opening_rows"),
        F.sum(F.when(F.col("_last"), F.col("rows")).otherwise(0)).alias("_closing"),
        F.max(F.when(F.col("rows") > 0, F.col("date"))).alias("last_active"),
    )
    return agg.where((F.col("opening_rows") > min_volume) & (F.col("_closing") == 0)).select(
        *keys, category, F.col("opening_rows").cast("bigint").alias("opening_rows"), "last_active"
    )


def box_stats(series: DataFrame, keys: Sequence[str], group: str, value: str) -> DataFrame:
    """Quartiles, IQR, whiskers (furthest values within 1.5 IQR) and outlier counts per group."""
    v = F.col(value).cast("double")
    quart = series.groupBy(*keys, group).agg(
        F.count(v).alias("days"), F.percentile(v, [0.25, 0.5, 0.75]).alias("_q")
    ).select(*keys, group, "days", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    joined = series.select(*keys, group, v.alias("_v")).join(quart, [*keys, group])
    return joined.groupBy(*keys, group, "days", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo) | (F.col("_v") > hi)).alias("outliers"),
    )

"""Jobs over billed items: daily revenue views, their profiles and quick baselines.

Every job reduces items to a daily series first (per facility, or per facility and segment)
and runs its statistics on that series, so the heavy work is one scan and one dedup shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.calendar import holiday_calendar
from wardcast.functions.stats import adjusted_skew, pearson, pearson_sql
from wardcast.operators import revenue as rev
from wardcast.operators.series import lag_col, trailing_mean
from wardcast.session import stored
from wardcast.sources.tables import read_table

SERIES = ["facility_id", "segment"]


def _items(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "billing_items")


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per facility with encounters, items, ticket and the fourteen group totals."""
    return rev.daily_revenue(_items(spark, base))


def revenue_panel(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per facility and modelled segment on a shared zero-filled calendar."""
    return rev.revenue_panel(_items(spark, base))


def daily_revenue_by_specialty(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue and encounters per facility and specialty (items without one left out)."""
    return rev.revenue_by_category(_items(spark, base), "specialty")


def billing_overview(spark: SparkSession, base: str) -> DataFrame:
    """Items, encounters, days, date range, total and mean item amount per facility."""
    items = rev.unique_items(_items(spark, base), ["facility_id", "encounter_id", "entry_date", "amount"])
    agg = items.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("encounter_id").alias("encounters"),
        F.count_distinct("entry_date").alias("days"),
        F.min("entry_date").alias("first_date"),
        F.max("entry_date").alias("last_date"),
        F.sum("amount").cast("decimal(28,2)").alias("total"),
        F.round(F.avg("amount"), 2).cast("decimal(22,2)").alias("mean_item"),
    )
    return agg.select(
        "*",
        F.try_divide(F.col("encounters").cast("double"), F.col("days").cast("double")).alias("encounters_per_day"),
        F.try_divide(F.col("total").cast("double"), F.col("days").cast("double")).alias("revenue_per_day"),
    )


def weekly_specialty_revenue(
    spark: SparkSession, base: str, specialty: str = settings.RETIRED_SPECIALTY, since=dt.date(2025, 10, 1)
) -> DataFrame:
    """One specialty's revenue per Monday-start week and encounter type since a start date."""
    items = rev.unique_items(
        _items(spark, base).where((F.col("specialty") == specialty) & (F.col("entry_date") >= F.lit(since))),
        ["facility_id", "entry_date", "encounter_type", "amount"],
    )
    week = F.date_trunc("week", F.col("entry_date")).cast("date")
    return items.groupBy("facility_id", week.alias("week"), "encounter_type").agg(
        F.sum("amount").cast("decimal(28,2)").alias("revenue")
    )


def top_specialties_by_revenue(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ten specialties with the largest total revenue per facility."""
    items = rev.unique_items(_items(spark, base).where(F.col("specialty").isNotNull()), ["facility_id", "specialty", "amount"])
    totals = items.groupBy("facility_id", "specialty").agg(F.sum("amount").cast("decimal(28,2)").alias("total"))
    return rev.top_categories(totals, ["facility_id"], "specialty", n).select("facility_id", "rank", "specialty", "total")


def top_specialty_series(spark: SparkSession, base: str, n: int = 5, window: int = 14) -> DataFrame:
    """Daily revenue of each facility's five largest specialties with a 14-row trailing mean
    over the days each specialty was billed."""
    daily = rev.revenue_by_category(_items(spark, base), "specialty")
    totals = daily.groupBy("facility_id", "specialty").agg(F.sum("total").alias("total"))
    top = rev.top_categories(totals, ["facility_id"], "specialty", n).select("facility_id", "specialty", "rank")
    keys = ["facility_id", "specialty"]
    frame = Window.partitionBy(*keys).orderBy("date").rowsBetween(1 - window, 0)
    return daily.join(top, keys).select(
        "facility_id", "specialty", "date", "rank", "total",
        F.when(F.count(F.lit(1)).over(frame) == window, F.avg(F.col("total").cast("double")).over(frame)).alias(
            f"moving_avg_{window}"
        ),
    )


def low_revenue_days(spark: SparkSession, base: str, threshold: float = 10000) -> DataFrame:
    """Days, mean daily revenue, zero days and days under a threshold per revenue series."""
    panel = revenue_panel(spark, base)
    return panel.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("total").cast("double")).alias("mean_total"),
        F.count_if(F.col("total") == 0).alias("zero_days"),
        F.count_if(F.col("total") < F.lit(threshold)).alias("low_days"),
    )


def weekday_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean daily revenue per weekday (0 = Monday) with peak and trough and their ratio."""
    daily = daily_revenue(spark, base)
    means = daily.groupBy("facility_id", F.weekday("date").alias("weekday")).agg(
        F.avg(F.col("total").cast("double")).alias("mean_total")
    )
    w_hi = Window.partitionBy("facility_id").orderBy(F.desc("mean_total"), F.asc("weekday"))
    w_lo = Window.partitionBy("facility_id").orderBy(F.asc("mean_total"), F.asc("weekday"))
    w_all = Window.partitionBy("facility_id")
    flagged = means.withColumn("is_peak", F.row_number().over(w_hi) == 1).withColumn(
        "is_trough", F.row_number().over(w_lo) == 1
    )
    peak = F.max(F.when(F.col("is_peak"), F.col("mean_total"))).over(w_all)
    trough = F.max(F.when(F.col("is_trough"), F.col("mean_total"))).over(w_all)
    return flagged.select(
        "facility_id", "weekday", "mean_total", "is_peak", "is_trough",
        F.when(trough != 0, peak / trough).alias("peak_to_trough"),
    )


def weekday_index(spark: SparkSession, base: str) -> DataFrame:
    """Each weekday's mean revenue as a percentage of the plain mean of the seven weekday means."""
    panel = revenue_panel(spark, base)
    means = panel.groupBy(*SERIES, F.weekday("date").alias("weekday")).agg(
        F.avg(F.col("total").cast("double")).alias("weekday_mean")
    )
    grid = panel.select(*SERIES).distinct().withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    full = grid.join(means, [*SERIES, "weekday"], "left").fillna(0.0, subset=["weekday_mean"])
    base_mean = F.avg("weekday_mean").over(Window.partitionBy(*SERIES))
    return full.select(
        *SERIES, "weekday", "weekday_mean",
        F.when(base_mean != 0, F.col("weekday_mean") / base_mean * 100).alias("index_pct"),
    )


def revenue_mix(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """Share of each positive revenue group in a facility's total, ranked, with top-5 concentration."""
    items = rev.unique_items(
        _items(spark, base).where(F.col("revenue_group").isNotNull() & F.col("amount").isNotNull()),
        ["facility_id", "revenue_group", "amount"],
    )
    groups = items.groupBy("facility_id", "revenue_group").agg(F.sum("amount").cast("decimal(28,2)").alias("group_total"))
    kept = groups.where(F.col("group_total") > 0)
    w_all = Window.partitionBy("facility_id")
    w_rank = Window.partitionBy("facility_id").orderBy(F.desc("group_total"), F.asc("revenue_group"))
    shares = kept.select(
        "facility_id", "revenue_group", "group_total",
        (F.col("group_total").cast("double") / F.sum(F.col("group_total").cast("double")).over(w_all) * 100).alias("share_pct"),
        F.row_number().over(w_rank).alias("rank"),
    )
    return shares.withColumn(
        "top5_pct", F.sum(F.when(F.col("rank") <= top, F.col("share_pct")).otherwise(0.0)).over(w_all)
    )


def revenue_summary(spark: SparkSession, base: str) -> DataFrame:
    """Span, mean, spread, ticket as a ratio of sums and revenue-volume correlation per facility."""
    daily = daily_revenue(spark, base)
    total = F.col("total").cast("double")
    agg = daily.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg(total).alias("mean_total"),
        F.stddev_samp(total).alias("std_total"),
        F.sum(total).alias("_sum_total"),
        F.sum("encounters").alias("_sum_enc"),
        pearson(total, F.col("encounters")).alias("corr_volume"),
    )
    return agg.select(
        "facility_id", "days", "first_date", "last_date", "mean_total", "std_total",
        F.when(F.col("mean_total") != 0, F.col("std_total") / F.col("mean_total")).alias("cv"),
        F.try_divide(F.col("_sum_total"), F.col("_sum_enc").cast("double")).alias("ticket"),
        "corr_volume",
        (F.abs("corr_volume") > 0.7).alias("strong_correlation"),
    )


def _scaled_values(panel: DataFrame) -> DataFrame:
    """Revenue per series on two scales: 'raw' and 'log1p' (days with total >= 0)."""
    total = F.col("total").cast("double")
    scales = F.array(F.struct(F.lit("raw").alias("scale"), total.alias("v")), F.struct(F.lit("log1p").alias("scale"), F.when(total >= 0, F.log1p(total)).alias("v")))
    return panel.select(*SERIES, F.inline(scales)).where(F.col("v").isNotNull())


def bin_number(value: F.Column, low: F.Column, high: F.Column, bins: int) -> F.Column:
    """Number from 1 of the equal-width bin that holds ``value``: from its lower edge on, the last
    one with its upper edge. A division may miss by one beside an edge, so the edges decide."""
    width = (high - low) / bins
    guess = F.least(F.floor((value - low) / width).cast("int") + 1, F.lit(bins))
    moved = guess + F.when(value < low + (guess - 1) * width, -1).when((guess < bins) & (value >= low + guess * width), 1).otherwise(0)
    return F.when(high == low, F.lit(1)).otherwise(moved)


def revenue_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of daily segment revenue, raw and after log1p, per series."""
    values = _scaled_values(stored(revenue_panel(spark, base), "revenue_panel"))
    keys = [*SERIES, "scale"]
    rng = values.groupBy(*keys).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = bin_number(F.col("v"), F.col("lo"), F.col("hi"), bins)
    counts = values.join(rng, keys).groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("days"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
    )


def skew_advice(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """Adjusted skewness of daily segment revenue, raw and after log1p, with the log advice."""
    panel = revenue_panel(spark, base)
    total = F.col("total").cast("double")
    logged = F.when(F.col("total") >= 0, F.log1p(total))
    return panel.groupBy(*SERIES).agg(
        F.count(total).alias("n"),
        adjusted_skew(total).alias("skew_raw"),
        adjusted_skew(logged).alias("skew_log"),
    ).withColumn("use_log", F.col("skew_raw") > threshold)


def calendar_effect(spark: SparkSession, base: str) -> DataFrame:
    """Holiday and weekend mean revenue against ordinary weekdays, in percent, per facility."""
    daily = daily_revenue(spark, base)
    holidays = holiday_calendar(read_table(spark, base, "holiday_rules")).select(F.col("holiday_date").alias("date")).distinct()
    marked = daily.join(F.broadcast(holidays.withColumn("_hol", F.lit(True))), "date", "left")
    hol = F.coalesce(F.col("_hol"), F.lit(False))
    weekend = F.weekday("date") >= 5
    total = F.col("total").cast("double")
    agg = marked.groupBy("facility_id").agg(
        F.coalesce(F.avg(F.when(hol, total)), F.lit(0.0)).alias("holiday_mean"),
        F.avg(F.when(weekend, total)).alias("weekend_mean"),
        F.avg(F.when(~weekend & ~hol, total)).alias("ordinary_mean"),
    )
    def pct(c: str):
        return F.when(F.col("ordinary_mean") != 0, (F.col(c) / F.col("ordinary_mean") - 1) * 100)

    return agg.select("facility_id", "holiday_mean", "weekend_mean", "ordinary_mean",
                      pct("holiday_mean").alias("holiday_pct"), pct("weekend_mean").alias("weekend_pct"))


def before_after_change(
    spark: SparkSession, base: str, change=settings.CHANGE_DATE, window: int = 60, threshold: float = 10.0
) -> DataFrame:
    """Mean revenue in the sixty days before and after a change date (the day itself excluded)."""
    panel = revenue_panel(spark, base)
    d, c = F.col("date"), F.lit(change)
    before = d.between(F.date_sub(c, window), F.date_sub(c, 1))
    after = d.between(F.date_add(c, 1), F.date_add(c, window))
    total = F.col("total").cast("double")
    agg = panel.groupBy(*SERIES).agg(
        F.avg(F.when(before, total)).alias("mean_before"), F.avg(F.when(after, total)).alias("mean_after")
    )
    delta = F.col("mean_after") - F.col("mean_before")
    delta_pct = F.when(F.col("mean_before") != 0, delta / F.col("mean_before") * 100)
    return agg.select(*SERIES, "mean_before", "mean_after", delta.alias("delta"), delta_pct.alias("delta_pct")).withColumn(
        "material", F.abs("delta_pct") > threshold
    )


def icu_driver_check(spark: SparkSession, base: str, strong: float = 0.5) -> DataFrame:
    """Correlation of daily inpatient revenue with intensive-care amounts and encounters."""
    panel = revenue_panel(spark, base).where(F.col("segment") == "inpatient")
    total = F.col("total").cast("double")
    agg = panel.groupBy("facility_id").agg(
        pearson(total, F.col("icu_amount").cast("double")).alias("r_amount"),
        pearson(total, F.col("icu_encounters").cast("double")).alias("r_encounters"),
    )
    driver = F.coalesce(F.col("r_amount") > strong, F.lit(False)) | F.coalesce(F.col("r_encounters") > strong, F.lit(False))
    return agg.withColumn("icu_driver", driver)


def approx_daily_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of daily revenue per series; mergeable sketches keep it one pass."""
    total = F.col("total").cast("double")
    q = F.percentile_approx(total, [0.25, 0.5, 0.75], accuracy)
    return revenue_panel(spark, base).groupBy(*SERIES).agg(
        F.count(total).alias("n"), F.min(total).alias("min"), q.alias("_q"), F.max(total).alias("max")
    ).select(*SERIES, "n", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q75"), "max")


def approx_daily_encounters(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct encounters per facility, segment and day from mergeable HLL sketches
    (exact coupon lists at small counts), with the exact item count."""
    items = rev.unique_items(_items(spark, base), ["facility_id", "entry_date", "encounter_type", "encounter_id"])
    seg = items.withColumn("segment", rev.segment_of(F.col("encounter_type"))).where(F.col("segment").isNotNull())
    return seg.groupBy("facility_id", "segment", F.col("entry_date").alias("date")).agg(
        F.count(F.lit(1)).alias("items"),
        F.hll_sketch_estimate(F.hll_sketch_agg("encounter_id", lg_k)).alias("encounters_est"),
    )


def moving_averages(spark: SparkSession, base: str, sizes=(7, 14, 30)) -> DataFrame:
    """Trailing 7, 14 and 30-day means of revenue, ticket and encounters, current day included."""
    daily = daily_revenue(spark, base)
    cols = [
        trailing_mean(m, n, ["facility_id"]).alias(f"{m}_ma_{n}")
        for m in ("total", "ticket", "encounters") for n in sizes
    ]
    return daily.select("facility_id", "date", *cols)


def naive_backtest(spark: SparkSession, base: str, tail: int = 60, lag: int = 7) -> DataFrame:
    """Weekly naive forecast scored on the last sixty days of each revenue series."""
    panel = revenue_panel(spark, base)
    w_desc = Window.partitionBy(*SERIES).orderBy(F.desc("date"))
    last = panel.withColumn("_rn", F.row_number().over(w_desc)).where(F.col("_rn") <= tail)
    shifted = last.withColumn("forecast", lag_col("total", lag, SERIES)).where(F.col("forecast").isNotNull())
    total, fc = F.col("total").cast("double"), F.col("forecast").cast("double")
    agg = shifted.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("scored_rows"), F.avg(F.abs(total - fc)).alias("mae"), F.avg(total).alias("mean_actual")
    )
    return agg.withColumn(
        "mae_pct", F.when(F.col("mean_actual") > 0, F.col("mae") / F.col("mean_actual") * 100).otherwise(0.0)
    )


def _modelled_rows(panel: DataFrame) -> DataFrame:
    """Panel rows a segment model sees: outpatient keeps only days with revenue."""
    active = F.lit(False)
    for s in settings.ACTIVE_DAY_SEGMENTS:
        active = active | (F.col("segment") == s)
    return panel.where(~active | (F.col("total") > 0))


def flat_baseline_forecast(panel: DataFrame, cutoffs=settings.REVENUE_CUTOFFS, n: int = 7) -> DataFrame:
    """Per series, the mean total of the last ``n`` training rows (date <= train end)."""
    train_end, _ = cutoffs
    rows = _modelled_rows(panel).where(F.col("date") <= F.lit(train_end))
    w = Window.partitionBy(*SERIES).orderBy(F.desc("date"))
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).groupBy(*SERIES).agg(
        F.avg(F.col("total").cast("double")).alias("baseline")
    )


def flat_baseline(spark: SparkSession, base: str, cutoffs=settings.REVENUE_CUTOFFS) -> DataFrame:
    """Constant revenue forecast equal to the mean of the last seven training days, on the test period."""
    panel = revenue_panel(spark, base)
    baseline = flat_baseline_forecast(panel, cutoffs)
    test = _modelled_rows(panel).where(F.col("date") > F.lit(cutoffs[1]))
    total = F.col("total").cast("double")
    return test.join(baseline, SERIES).groupBy(*SERIES, "baseline").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(total - F.col("baseline"))).alias("test_mae"),
        F.avg(total).alias("test_mean"),
    ).select(*SERIES, "baseline", "test_rows", "test_mae", "test_mean")


def bottom_up_total(spark: SparkSession, base: str, test_after=settings.REVENUE_CUTOFFS[1]) -> DataFrame:
    """Facility revenue forecast as the sum of the segments' weekly naive forecasts on test
    dates common to all segments, with its error measures."""
    panel = revenue_panel(spark, base).withColumn("forecast", lag_col("total", 7, SERIES))
    rows = _modelled_rows(panel).where((F.col("date") > F.lit(test_after)) & F.col("forecast").isNotNull())
    n_segments = len(settings.SEGMENTS)
    per_day = rows.groupBy("facility_id", "date").agg(
        F.count(F.lit(1)).alias("_segments"),
        F.sum(F.col("total").cast("double")).alias("actual"),
        F.sum(F.col("forecast").cast("double")).alias("forecast"),
    ).where(F.col("_segments") == n_segments)
    med = per_day.groupBy("facility_id").agg(F.median("actual").alias("_median"))
    err = F.col("actual") - F.col("forecast")
    keep = (F.col("actual") >= 0.2 * F.col("_median")) & (F.col("actual") > 0)
    agg = per_day.join(med, "facility_id").groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg("actual").alias("mean_actual"),
        F.avg(F.when(keep, F.abs(err) / F.col("actual") * 100)).alias("filtered_mape"),
        F.avg("forecast").alias("mean_forecast"),
    )
    return agg.select(
        "facility_id", "days", "mae", "rmse",
        F.when(F.col("mean_actual") != 0, F.col("mae") / F.col("mean_actual") * 100).alias("mae_pct_of_mean"),
        "filtered_mape", "mean_actual", "mean_forecast",
    )


SCREEN_CANDIDATES = ["encounters", "icu_amount", "icu_encounters", "surgery_amount", "hemodynamics_amount"]


def revenue_feature_screen(spark: SparkSession, base: str, top: int = 15) -> DataFrame:
    """Exploratory ranking of panel measures and lags by absolute correlation with daily revenue.

    Same-day measures are included, so this is for exploration, not for model features.
    """
    panel = revenue_panel(spark, base)
    lagged = panel.select(
        *SERIES, F.col("total").cast("double").alias("total"),
        *[F.col(c).cast("double").alias(c) for c in SCREEN_CANDIDATES],
        *[lag_col("total", k, SERIES).cast("double").alias(f"total_lag_{k}d") for k in (1, 7, 14)],
        *[lag_col("encounters", k, SERIES).cast("double").alias(f"encounters_lag_{k}d") for k in (1, 7, 14)],
    )
    names = SCREEN_CANDIDATES + [f"total_lag_{k}d" for k in (1, 7, 14)] + [f"encounters_lag_{k}d" for k in (1, 7, 14)]
    wide = lagged.groupBy(*SERIES).agg(*[F.expr(f"{pearson_sql(c, 'total')} AS `{c}`") for c in names])
    long = wide.select(*SERIES, F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("r")) for c in names])).alias("x"))
    w = Window.partitionBy(*SERIES).orderBy(F.desc_nulls_last(F.abs("x.r")), F.asc("x.feature"))
    return long.select(*SERIES, "x.feature", "x.r", F.row_number().over(w).alias("rank")).where(F.col("rank") <= top)

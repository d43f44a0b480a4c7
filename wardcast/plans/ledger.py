"""Jobs over the forecast ledger and model metadata: scoring, merging, error reports, cards."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.calendar import day_type, holiday_calendar
from wardcast.functions.stats import mape_pct, mean_abs, rmse
from wardcast.operators import ledger as lg
from wardcast.operators.profile import exact_median, weekday_name
from wardcast.operators.series import daily_counts, exclude_category, extend_horizon, horizon_rows, lag_col
from wardcast.plans.arrivals import arrival_history, arrival_series
from wardcast.session import run_folder, stored
from wardcast.sources import ingest
from wardcast.sources.snapshot import current_path, read_snapshot, write_snapshot
from wardcast.sources.tables import LEDGER_COLUMNS, read_table

LOG = logging.getLogger(__name__)


def scored_ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "forecast_ledger").where(F.col("actual").isNotNull())


def forecast_error_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MAE, RMSE and MAPE of scored ledger forecasts per model and horizon."""
    led = scored_ledger(spark, base)
    err = F.col("actual") - F.col("forecast")
    return led.groupBy("model_id", "horizon_days").agg(
        F.count(F.lit(1)).alias("rows"),
        mean_abs(err).alias("mae"),
        rmse(err).alias("rmse"),
        mape_pct(F.col("actual"), F.col("forecast")).alias("mape"),
        F.count_if(F.col("actual") == 0).alias("zero_actuals"),
        F.avg(F.col("actual").cast("double")).alias("mean_actual"),
    )


def robust_error_metrics(spark: SparkSession, base: str, floor: float = 0.2) -> DataFrame:
    """Error measures that resist small actuals: MAE as % of the mean, median absolute error and a
    MAPE over days whose actual is at least ``floor`` times the median actual."""
    led = scored_ledger(spark, base).select(
        "model_id", F.col("actual").cast("double").alias("a"), F.col("forecast").cast("double").alias("f")
    )
    med = exact_median(led, ["model_id"], "a").withColumnRenamed("median", "_med_a").join(
        exact_median(led.withColumn("error", F.abs(F.col("a") - F.col("f"))), ["model_id"], "error").withColumnRenamed("median", "median_ae"),
        "model_id",
    )
    keep = (F.col("a") >= floor * F.col("_med_a")) & (F.col("a") > 0)
    agg = led.join(med, "model_id").groupBy("model_id", "median_ae").agg(
        F.avg(F.abs(F.col("a") - F.col("f"))).alias("_mae"),
        F.avg("a").alias("_mean"),
        F.avg(F.when(keep, F.abs(F.col("a") - F.col("f")) / F.col("a") * 100)).alias("filtered_mape"),
        F.count_if(keep).alias("filtered_rows"),
    )
    return agg.select(
        "model_id",
        F.when(F.col("_mean") != 0, F.col("_mae") / F.col("_mean") * 100).alias("mae_pct_of_mean"),
        "median_ae", "filtered_mape", "filtered_rows",
    )


def _naive_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Daily arrival series shifted a week forward: (facility_id, target_date, naive)."""
    series = arrival_series(read_table(spark, base, "arrivals"))
    return series.select("facility_id", F.date_add("date", 7).alias("target_date"), F.col("arrivals").alias("naive"))


def gain_over_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Each model's one-day-ahead MAE against the weekly naive forecast on the same days, ranked."""
    led = scored_ledger(spark, base).where(F.col("horizon_days") == 1)
    rows = led.join(_naive_lookup(spark, base), ["facility_id", "target_date"])
    agg = rows.groupBy("facility_id", "model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        mean_abs(F.col("actual") - F.col("forecast")).alias("mae"),
        mean_abs(F.col("actual") - F.col("naive")).alias("baseline_mae"),
    )
    gain = F.when(F.col("baseline_mae") != 0, (1 - F.col("mae") / F.col("baseline_mae")) * 100)
    w = Window.partitionBy("facility_id").orderBy(F.asc("mae"), F.asc("model_id"))
    return agg.select("facility_id", "model_id", "rows", "mae", "baseline_mae", gain.alias("gain_pct"), F.row_number().over(w).alias("rank"))


def error_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Forecast error of scored rows by weekday ('0' = Monday) and by day type."""
    led = scored_ledger(spark, base)
    hol = holiday_calendar(read_table(spark, base, "holiday_rules")).select(F.col("holiday_date").alias("target_date")).distinct()
    led = led.join(F.broadcast(hol.withColumn("_hol", F.lit(True))), "target_date", "left")
    buckets = F.array(
        F.struct(F.lit("weekday").alias("dimension"), F.weekday("target_date").cast("string").alias("bucket")),
        F.struct(F.lit("day_type").alias("dimension"), day_type(F.coalesce(F.col("_hol"), F.lit(False)), F.col("target_date")).alias("bucket")),
    )
    x = led.select("model_id", F.abs(F.col("actual") - F.col("forecast")).cast("double").alias("e"), F.explode(buckets).alias("b"))
    return x.groupBy("model_id", "b.dimension", "b.bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("e").alias("mean_abs_error"), F.max("e").alias("max_abs_error")
    )


def calibration_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Actual, forecast, weekly naive value and band per scored ledger row."""
    led = scored_ledger(spark, base).join(_naive_lookup(spark, base), ["facility_id", "target_date"], "left")
    return led.select(
        "facility_id", "target_date", "horizon_days", "model_id", "actual", "forecast", "naive", "lower_bound", "upper_bound",
        (F.col("actual") - F.col("forecast")).cast("decimal(19,2)").alias("residual"),
        ((F.col("lower_bound") <= F.col("actual")) & (F.col("actual") <= F.col("upper_bound"))).alias("inside_band"),
    )


def worst_forecasts(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The five largest one-day-ahead misses per model, with signed error and weekday name."""
    led = scored_ledger(spark, base).where(F.col("horizon_days") == 1)
    w = Window.partitionBy("model_id").orderBy(F.desc("abs_error"), F.asc("target_date"), F.asc("facility_id"))
    top = led.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.withColumn("_wd", F.weekday("target_date")).select(
        "model_id", "rank", "facility_id", "target_date", "actual", "forecast",
        (F.col("actual") - F.col("forecast")).cast("decimal(19,2)").alias("error"),
        "abs_error", weekday_name("_wd").alias("weekday"),
    )


def resolve_model(spark: SparkSession, base: str) -> DataFrame:
    """Registry id of every model that produced new forecasts; an unregistered one fails the job."""
    return lg.resolve_models(read_table(spark, base, "forecast_runs"), read_table(spark, base, "model_registry"))


def runs_with_model_ids(runs: DataFrame, registry: DataFrame) -> DataFrame:
    ids = lg.resolve_models(runs, registry).select("model_name", "model_version", "model_id")
    return runs.join(ids, ["model_name", "model_version"])


def merge_runs(ledger: DataFrame, runs: DataFrame, registry: DataFrame) -> DataFrame:
    """The ledger after merging runs; rows older than the earliest run date pass through."""
    since = runs.agg(F.min("target_date")).first()[0]
    return lg.upsert_forecasts(ledger, runs_with_model_ids(runs, registry), since)


def forecast_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge new forecasts into the ledger and publish the result as a new ledger snapshot."""
    root = root or run_folder(spark, "forecast_upsert")
    merged = merge_runs(
        read_table(spark, base, "forecast_ledger"), read_table(spark, base, "forecast_runs"), read_table(spark, base, "model_registry")
    )
    write_snapshot(merged, root, "forecast_ledger")
    return read_snapshot(spark, root, "forecast_ledger")


def closed_day_counts(
    history: DataFrame, as_of, since=None, retired: str = settings.RETIRED_SPECIALTY, keys: Sequence[str] = ("facility_id",)
) -> DataFrame:
    """Arrivals per facility (``keys``) and date before ``as_of`` without the retired specialty; only dates
    with rows. ``since`` prunes the history scan to the dates that can still be scored."""
    rows = history.where(F.col("arrived_at") < F.lit(as_of).cast("timestamp_ntz"))
    if since is not None:
        rows = rows.where(F.col("arrived_at") >= F.lit(since).cast("timestamp_ntz"))
    rows = exclude_category(rows, "specialty", retired)
    return daily_counts(rows, keys, "arrived_at")


def backfill(ledger: DataFrame, history: DataFrame, as_of, now) -> DataFrame:
    """Score unscored ledger rows of closed days.

    Only ledger rows from the oldest unscored closed day on can change; older rows pass through
    a filter untouched, and the history scan starts at that day too.
    """
    since = ledger.where(F.col("actual").isNull() & (F.col("target_date") < F.lit(as_of))).agg(F.min("target_date")).first()[0]
    if since is None:
        return ledger.select(*LEDGER_COLUMNS, F.lit(False).alias("updated"))
    old = ledger.where(F.col("target_date") < F.lit(since)).select(*LEDGER_COLUMNS, F.lit(False).alias("updated"))
    recent = ledger.where(F.col("target_date") >= F.lit(since))
    return old.unionByName(lg.backfill_actuals(recent, closed_day_counts(history, as_of, since), as_of, now))


def backfill_batches(ledger: DataFrame, history: DataFrame, appended: DataFrame, stamps: list[dt.datetime]) -> DataFrame:
    """The ledger as one ``backfill`` after each of several extract batches would leave it.

    ``stamps`` are the extraction times of the batches, ascending; ``appended`` holds the encounters
    they add to ``history``, with the time of their batch as ``loaded_at``. A day is scored with the
    first batch that finds it closed and with arrivals, from what was loaded until then.
    """
    as_of = stamps[-1].date()
    since = ledger.where(F.col("actual").isNull() & (F.col("target_date") < F.lit(as_of))).agg(F.min("target_date")).first()[0]
    if since is None:
        return ledger.select(*LEDGER_COLUMNS, F.lit(False).alias("updated"))
    day = ["facility_id", "date"]
    held = closed_day_counts(history, as_of, since).withColumn("loaded_at", F.lit(stamps[0]).cast("timestamp_ntz"))
    added = closed_day_counts(appended, as_of, since, keys=["facility_id", "loaded_at"])
    times = F.array(*[F.lit(s).cast("timestamp_ntz") for s in stamps])
    first = F.min("loaded_at").over(Window.partitionBy(*day))
    scored_at = F.get(F.filter(times, lambda t: (t >= F.col("first")) & (F.to_date(t) > F.col("date"))), F.lit(0))
    counts = (
        held.unionByName(added).withColumn("first", first).withColumn("scored_at", scored_at)
        .where(F.col("loaded_at") <= F.col("scored_at"))
        .groupBy(*day, "scored_at").agg(F.sum("arrivals").alias("arrivals"))
    )
    return lg.backfill_actuals(ledger, counts, as_of, F.col("scored_at"))


def ingested_history(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals plus the encounters the nightly insert-only load appends from the extracts."""
    arrivals = read_table(spark, base, "arrivals")
    appended = ingest.rows_to_append(read_table(spark, base, "arrival_extracts"), arrivals)
    return arrival_history(arrivals, appended)


def forecast_backfill(spark: SparkSession, base: str, as_of=settings.AS_OF, now=settings.NOW) -> DataFrame:
    """Score past ledger rows without an actual against the closed day's arrival count; ``updated``
    marks them, and their number is logged."""
    count = Observation()
    scored = backfill(read_table(spark, base, "forecast_ledger"), ingested_history(spark, base), as_of, now)
    result = stored(scored.observe(count, F.count_if("updated").alias("updated")), "forecast_backfill")
    LOG.info("%d past forecasts scored", count.get["updated"])
    return result


def model_card_parse(spark: SparkSession, base: str) -> DataFrame:
    """Model metadata documents of three shapes as one typed row per model."""
    return lg.parse_cards(read_table(spark, base, "model_cards")).drop("card_path", "doc")


def model_registration(
    spark: SparkSession, base: str, root: str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Registry rows for cards not registered yet; the registry is republished with them appended.

    A registry that an earlier run published below ``root`` is the one that counts, so a second run
    adds nothing. The model lies beside its card: ``X_card.json`` describes ``X.bin``.
    """
    root = root or run_folder(spark, "model_registration")
    published = current_path(spark, root, "model_registry")
    registry = spark.read.parquet(published) if published else read_table(spark, base, "model_registry")
    new = lg.new_registry_rows(lg.parse_cards(read_table(spark, base, "model_cards")), registry)
    write_snapshot(new, root, "registry_additions")
    added = read_snapshot(spark, root, "registry_additions")
    full = registry.unionByName(
        added.select(*added.columns, F.lit("model_registration").alias("created_by"), F.lit(None).cast("string").alias("notes"),
                     F.regexp_replace("card_path", r"_card\.json$", ".bin").alias("model_path"),
                     F.lit(now or dt.datetime.now()).cast("timestamp_ntz").alias("created_at")),
    )
    write_snapshot(full.select(*registry.columns), root, "model_registry")
    return added


def period_text(start: str, end: str) -> F.Column:
    return F.concat_ws(" a ", F.date_format(start, "yyyy-MM-dd"), F.date_format(end, "yyyy-MM-dd"))


def compare_cards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Test MAE, MAPE and RMSE of two parsed cards side by side, with new - old for MAE and MAPE
    and both test periods (the versions may have been tested on different days)."""
    o = old.select(
        F.col("test_mae").alias("o_mae"), F.col("test_mape").alias("o_mape"), F.col("test_rmse").alias("o_rmse"),
        period_text("test_start", "test_end").alias("old_test_period"),
    )
    n = new.select(
        F.col("test_mae").alias("n_mae"), F.col("test_mape").alias("n_mape"), F.col("test_rmse").alias("n_rmse"),
        period_text("test_start", "test_end").alias("new_test_period"),
    )
    # Each side is one card: stack them and fold into a single row.
    both = o.unionByName(n, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["o_mae", "o_mape", "o_rmse", "old_test_period", "n_mae", "n_mape", "n_rmse", "new_test_period"]]
    )
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(f"o_{m}").alias("old"), F.col(f"n_{m}").alias("new"),
                     (F.col(f"n_{m}") - F.col(f"o_{m}")).alias("delta") if m != "rmse" else F.lit(None).cast("double").alias("delta"))
            for m in ("mae", "mape", "rmse")
        ]
    )
    return both.select(F.explode(rows).alias("r"), "old_test_period", "new_test_period").select(
        "r.metric", "r.old", "r.new", "r.delta", "old_test_period", "new_test_period"
    )


def compare_versions(
    spark: SparkSession, base: str, model: str = "er_volume", old: str = "v1.0", new: str = "v2.0"
) -> DataFrame:
    """Test metrics of two versions of a model from their cards, side by side."""
    cards = lg.parse_cards(read_table(spark, base, "model_cards")).where(F.col("model_name") == model)
    return compare_cards(cards.where(F.col("version") == old), cards.where(F.col("version") == new))


def seasonal_naive_scores(
    history: DataFrame, valid_start=dt.date(2026, 1, 1), test_after=settings.VOLUME_V1_CUTOFFS[1]
) -> DataFrame:
    """Same-weekday-last-week forecast of a daily series, scored per split (validation, test)."""
    f = history.withColumn("forecast", lag_col("arrivals", 7, ["facility_id"])).where(F.col("forecast").isNotNull())
    split = F.when(F.col("date").between(F.lit(valid_start), F.lit(test_after)), F.lit("validation")).when(
        F.col("date") > F.lit(test_after), F.lit("test")
    )
    f = f.withColumn("split", split).where(F.col("split").isNotNull())
    a, fc = F.col("arrivals").cast("double"), F.col("forecast").cast("double")
    return f.groupBy("facility_id", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(a - fc)).alias("mae"),
        mape_pct(a, fc).alias("mape"),
        F.count_if(a == 0).alias("zero_actuals"),
    )


def seasonal_naive_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Same-weekday-last-week forecast of daily arrivals, scored on the validation and test periods."""
    return seasonal_naive_scores(arrival_series(read_table(spark, base, "arrivals")))


def naive_weekly_forecast(spark: SparkSession, base: str, as_of=settings.AS_OF, h: int = 7) -> DataFrame:
    """Seven-day forecast from the same weekday last week, banded by the baseline's test MAE."""
    history = stored(arrival_series(ingested_history(spark, base), as_of), "arrival_series")
    extended = extend_horizon(history, ["facility_id"], "arrivals", h)
    fc = extended.withColumn("forecast", lag_col("arrivals", 7, ["facility_id"]).cast("double"))
    rows = horizon_rows(fc, ["facility_id"], as_of, h)
    mae = seasonal_naive_scores(history).where(F.col("split") == "test").select("facility_id", "mae")
    out = rows.join(mae, "facility_id", "left")
    return out.select(
        "facility_id", F.col("date").alias("target_date"), F.col("horizon_days").cast("int").alias("horizon_days"), "forecast",
        F.round(F.col("forecast") - F.col("mae"), 2).cast("decimal(18,2)").alias("lower_bound"),
        F.round(F.col("forecast") + F.col("mae"), 2).cast("decimal(18,2)").alias("upper_bound"),
    )

"""Jobs that watch the forecasts: errors that drift, errors after late rows, missing weather, and
what a daily run did."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.operators.revenue import revenue_panel
from wardcast.operators.series import extend_horizon
from wardcast.plans.arrivals import arrival_series, counted_arrivals
from wardcast.plans.calendar_weather import daily_weather
from wardcast.plans.ingest import appended_arrivals, ingest_extracts
from wardcast.plans.ledger import arrival_history, closed_day_counts, ingested_history
from wardcast.plans.models import daily_forecast_cycle
from wardcast.session import run_folder, stored
from wardcast.sources.ingest import quarantine
from wardcast.sources.snapshot import current_path
from wardcast.sources.tables import read_table

LOG = logging.getLogger(__name__)


def forecast_drift_alert(spark: SparkSession, base: str, window: int = 14, multiple: float = 1.25) -> DataFrame:
    """Per facility and model, the one-day-ahead error over the last ``window`` scored days beside
    the model's test error; ``alert`` marks errors above ``multiple`` times that. Days without a
    score are passed over. An unregistered model has no test error and no alert."""
    scored = read_table(spark, base, "forecast_ledger").where(F.col("actual").isNotNull() & (F.col("horizon_days") == 1))
    latest = Window.partitionBy("facility_id", "model_id").orderBy(F.desc("target_date"))
    recent = scored.withColumn("nth", F.dense_rank().over(latest)).where(F.col("nth") <= window)
    errors = recent.groupBy("facility_id", "model_id").agg(
        F.count("*").cast("int").alias("scored_days"), F.min("target_date").alias("first_date"), F.max("target_date").alias("last_date"),
        F.avg(F.abs(F.col("actual") - F.col("forecast")).cast("double")).alias("mae"),
    )
    models = read_table(spark, base, "model_registry").select(F.col("id").alias("model_id"), "status", "test_mae")
    return errors.join(models, "model_id", "left").select(
        "facility_id", "model_id", "status", "scored_days", "first_date", "last_date", "mae", "test_mae",
        (F.col("mae") > multiple * F.col("test_mae")).alias("alert"),
    )


def restated_forecast_errors(spark: SparkSession, base: str, as_of=settings.AS_OF) -> DataFrame:
    """Errors of scored forecasts as stored, and against today's counts and totals: encounters and
    items that came in late change days after they were scored. The ledgers stay as they are."""
    columns = ["ledger", "facility_id", "series", "model_version", "target_date", "actual", "forecast"]

    def scored(table: str, name: str, series: str) -> DataFrame:
        rows = read_table(spark, base, table).where(F.col("actual").isNotNull())
        return rows.withColumns({"ledger": F.lit(name), "series": F.col(series)}).select(*columns)

    counts = closed_day_counts(ingested_history(spark, base), as_of).select("facility_id", F.col("date").alias("target_date"), F.col("arrivals").alias("current"))
    totals = revenue_panel(read_table(spark, base, "billing_items")).select(
        "facility_id", F.col("segment").alias("series"), F.col("date").alias("target_date"), F.col("total").alias("current")
    )
    arrivals = scored("forecast_ledger", "arrivals", "model_name").join(counts, ["facility_id", "target_date"], "left")
    revenue = scored("revenue_ledger", "revenue", "segment").join(totals, ["facility_id", "series", "target_date"], "left")
    current = F.coalesce(F.col("current"), F.lit(0)).cast("decimal(28,2)").alias("current")
    rows = arrivals.select(*columns, current).unionByName(revenue.select(*columns, current))
    change = F.col("current") - F.col("actual")
    return rows.groupBy("ledger", "facility_id", "series", "model_version").agg(
        F.count("*").alias("scored"), F.count_if(change != 0).alias("changed"), F.avg(change.cast("double")).alias("mean_change"),
        F.avg(F.abs(F.col("actual") - F.col("forecast")).cast("double")).alias("stored_mae"),
        F.avg(F.abs(F.col("current") - F.col("forecast")).cast("double")).alias("restated_mae"),
    )


def weather_coverage_report(spark: SparkSession, base: str, as_of=settings.AS_OF, ahead: int = 7) -> DataFrame:
    """Per weather location, how many days of its facilities' feature rows have observed, only
    forecast, or no weather, and which days lack a measure."""
    history = extend_horizon(arrival_series(ingested_history(spark, base), as_of), ["facility_id"], "arrivals", ahead)
    places = read_table(spark, base, "facilities").select("facility_id", "location_id")
    days = history.select("facility_id", "date").join(places, "facility_id").select("location_id", "date").distinct()
    whole = F.lit(True)
    for measure in settings.WEATHER_MEASURES:
        whole = whole & F.col(measure).isNotNull()
    weather = daily_weather(spark, base).select("location_id", "date", "source", whole.alias("whole"))
    missing, partial = F.col("source").isNull(), F.col("source").isNotNull() & ~F.col("whole")
    return days.join(weather, ["location_id", "date"], "left").groupBy("location_id").agg(
        F.count("*").alias("days"), F.count_if(F.col("source") == "archive").alias("archive_days"),
        F.count_if(F.col("source") == "forecast").alias("forecast_days"), F.count_if(missing).alias("missing_days"),
        F.count_if(partial).alias("partial_days"),
        F.array_sort(F.collect_list(F.when(missing | partial, F.col("date")))).alias("incomplete_dates"),
    )


def daily_cycle_report(
    spark: SparkSession, base: str, model_root: str, root: str | None = None, as_of=settings.AS_OF, now=settings.NOW, **cycle
) -> DataFrame:
    """Run the daily volume job and tell per facility what it did: encounters appended, extract rows
    rejected, the history's last day, days forecast, and past forecasts scored.

    A facility without a forecast is a warning, never a failure. A second run below the same
    ``root`` appends and scores nothing."""
    root = root or run_folder(spark, "daily_cycle_report")
    arrivals, extracts = read_table(spark, base, "arrivals"), read_table(spark, base, "arrival_extracts")
    appended = ingest_extracts(spark, arrivals, extracts, f"{root}/ingest")  # the job below goes on from it
    published = current_path(spark, root, "forecast_ledger")
    before = spark.read.parquet(published) if published else read_table(spark, base, "forecast_ledger")
    after = daily_forecast_cycle(spark, base, model_root, root, as_of, now, **cycle)

    per_facility = lambda rows, name: rows.groupBy("facility_id").agg(F.count("*").alias(name))
    unscored = lambda ledger: ledger.where(F.col("actual").isNull() & (F.col("target_date") < F.lit(as_of)))
    history = counted_arrivals(arrival_history(arrivals, appended_arrivals(spark, f"{root}/ingest")), as_of)
    made = after.where((F.col("generated_at") == F.lit(now).cast("timestamp_ntz")) & (F.col("target_date") >= F.lit(as_of)))
    report = read_table(spark, base, "facilities").select("facility_id").where(F.col("facility_id").isNotNull()).distinct()
    for counted in (
        per_facility(appended, "appended"),
        per_facility(quarantine(extracts).select("facility_id", "encounter_id", "extracted_at").distinct(), "rejected"),
        history.groupBy("facility_id").agg(F.to_date(F.max("arrived_at")).alias("history_end")),
        made.groupBy("facility_id").agg(F.count_distinct("target_date").cast("int").alias("forecast_days")),
        per_facility(unscored(before), "open_before"),
        per_facility(unscored(after), "open_after"),
    ):
        report = report.join(counted, "facility_id", "left")
    report = report.fillna(0)
    result = stored(
        report.select(
            "facility_id", "appended", "rejected", "history_end", "forecast_days", (F.col("forecast_days") == 0).alias("no_forecast"),
            (F.col("open_before") - F.col("open_after")).alias("scored"),
        ),
        "daily_cycle_report",
    )
    for row in result.where("no_forecast").toLocalIterator():
        LOG.warning("facility %s has no forecast", row["facility_id"])
    return result

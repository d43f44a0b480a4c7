"""Jobs over the emergency arrivals history: the daily series and its profiles.

Each job takes the folder holding the landed tables (``base``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.operators import profile
from wardcast.operators.series import daily_counts, densify, exclude_category
from wardcast.sources.tables import read_table

KEYS = ["facility_id"]


def counted_arrivals(arrivals: DataFrame, as_of=settings.AS_OF, retired: str | None = settings.RETIRED_SPECIALTY) -> DataFrame:
    """Arrivals before ``as_of`` 00:00 without the retired specialty (compared exactly; NULL kept)."""
    rows = arrivals.where(F.col("arrived_at") < F.lit(as_of).cast("timestamp_ntz"))
    return exclude_category(rows, "specialty", retired) if retired is not None else rows


def arrival_series(arrivals: DataFrame, as_of=settings.AS_OF, retired: str | None = settings.RETIRED_SPECIALTY) -> DataFrame:
    """Zero-filled daily arrivals per facility from its first to its last counted date."""
    counts = daily_counts(counted_arrivals(arrivals, as_of, retired).select("facility_id", "arrived_at", "specialty"), KEYS, "arrived_at")
    return densify(counts, KEYS, ["arrivals"], fill=0)


def all_rows_series(arrivals: DataFrame) -> DataFrame:
    """Zero-filled daily counts of every arrivals row (no date or specialty filter)."""
    return densify(daily_counts(arrivals.select("facility_id", "arrived_at"), KEYS, "arrived_at"), KEYS, ["arrivals"], fill=0)


def daily_arrival_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily emergency arrivals per facility before the run date, retired specialty left out,
    on a gap-free calendar (days without arrivals count zero)."""
    return arrival_series(read_table(spark, base, "arrivals"))


def coverage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, first and last arrival, whole days elapsed and arrivals per elapsed day per facility."""
    return profile.coverage(read_table(spark, base, "arrivals"), KEYS, "arrived_at")


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Fill rate and distinct values of every arrivals column, most filled first."""
    return profile.column_profile(read_table(spark, base, "arrivals"))


def describe_daily_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, std, quartiles and extremes of each facility's daily arrival series."""
    return profile.describe(daily_arrival_series(spark, base), KEYS, "arrivals")


def gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Days in range, with and without arrivals, and the first twenty missing days."""
    arrivals = read_table(spark, base, "arrivals").select("facility_id", "arrived_at")
    return profile.gap_report(daily_counts(arrivals, KEYS, "arrived_at"), KEYS)


def sigma_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Days more than three standard deviations above the facility mean, ten largest."""
    return profile.sigma_anomalies(all_rows_series(read_table(spark, base, "arrivals")), KEYS, "arrivals")


def hour_profile(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals per stored hour with the busiest and quietest hour marked."""
    counts = (
        read_table(spark, base, "arrivals")
        .groupBy("facility_id", F.col("arrival_hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return profile.busiest_quietest(counts, KEYS, "hour")


def weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals per stored weekday (1 = Sunday) with English day names."""
    names = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    counts = read_table(spark, base, "arrivals").groupBy("facility_id", "weekday").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "facility_id", "weekday",
        F.try_element_at(F.array(*[F.lit(n) for n in names]), F.col("weekday")).alias("weekday_name"),
        "rows",
    )


def weekday_hour_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals per stored weekday and hour: the non-empty cells of a weekly heat map."""
    return (
        read_table(spark, base, "arrivals")
        .groupBy("facility_id", "weekday", F.col("arrival_hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def specialty_day_matrix(spark: SparkSession, base: str, days: int = 180) -> DataFrame:
    """Arrivals per day and specialty over each facility's last 180 days, zero-filled."""
    arrivals = read_table(spark, base, "arrivals").select("facility_id", "arrived_at", "specialty")
    return profile.category_day_matrix(arrivals, KEYS, "arrived_at", "specialty", days)


def discontinued_specialties(spark: SparkSession, base: str, min_volume: int = 50) -> DataFrame:
    """Specialties busy in the first thirty observed days of the recent window and idle in the last thirty."""
    matrix = specialty_day_matrix(spark, base)
    return profile.discontinued(matrix, KEYS, "specialty", edge=30, min_volume=min_volume)


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of daily arrivals by weekday (0 = Monday)."""
    series = daily_arrival_series(spark, base).withColumn("weekday", F.weekday("date"))
    return profile.box_stats(series, KEYS, "weekday", "arrivals")


def arrival_history(arrivals: DataFrame, appended: DataFrame | None) -> DataFrame:
    """The arrivals history with rows appended by the nightly ingest."""
    cols = ["encounter_id", "facility_id", "arrived_at", "specialty"]
    hist = arrivals.select(*cols)
    return hist if appended is None else hist.unionByName(appended.select(*cols))

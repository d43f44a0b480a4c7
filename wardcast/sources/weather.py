"""Landed weather payloads: decode, quarantine, pick one winner per location and day.

Each payload is a JSON object whose ``daily`` member holds ISO dates in ``time`` and eight
parallel arrays of measures. Decoding is a ``from_json`` with a declared schema followed by
a ``posexplode`` of the dates, so it runs inside whole-stage codegen with no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcast import settings

_ARRAY = T.ArrayType(T.DoubleType())
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "daily",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(src, _ARRAY) for src, _ in settings.WEATHER_ARRAYS]
                + [T.StructField(src, _ARRAY) for src in settings.WIND_ARRAYS]
            ),
        )
    ]
)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``parsed`` (the decoded JSON, NULL fields when unparsable) and ``reject_reason``."""
    parsed = payloads.withColumn("parsed", F.from_json("payload", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("parsed.daily.time").isNull(), F.lit("unparsable"))
    )
    return parsed.withColumn("reject_reason", reason)


def quarantined(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot be used: a failed call or a body without ``daily.time``."""
    return parse_payloads(payloads).where(F.col("reject_reason").isNotNull()).select(
        "fetch_id", "location_id", "endpoint", "fetched_at", "http_status", "reject_reason"
    )


def decode_weather(payloads: DataFrame) -> DataFrame:
    """One row per usable payload and position of ``daily.time``: the date and eight measures
    (JSON null stays NULL). Wind comes from the newer array name when the payload has it."""
    usable = parse_payloads(payloads).where(F.col("reject_reason").isNull())
    wind = F.coalesce(*[F.col(f"parsed.daily.{a}") for a in settings.WIND_ARRAYS])
    exploded = usable.select(
        "location_id", "endpoint", "fetch_id", "fetched_at", "parsed", wind.alias("_wind"),
        F.posexplode("parsed.daily.time").alias("_pos", "_day"),
    )
    idx = F.col("_pos") + 1
    measures = [F.try_element_at(F.col(f"parsed.daily.{src}"), idx).alias(dst) for src, dst in settings.WEATHER_ARRAYS]
    return exploded.select(
        "location_id", "endpoint", "fetch_id", "fetched_at",
        F.try_to_date(F.col("_day")).alias("date"),
        *measures,
        F.try_element_at(F.col("_wind"), idx).alias("wind_max"),
    ).where(F.col("date").isNotNull())


def weather_daily(decoded: DataFrame) -> DataFrame:
    """One winning payload per (location, date): archive beats forecast, then the latest fetch,
    then the larger fetch id. All measures come from the winner."""
    w = Window.partitionBy("location_id", "date").orderBy(
        F.when(F.col("endpoint") == "archive", 0).otherwise(1), F.desc("fetched_at"), F.desc("fetch_id")
    )
    return (
        decoded.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("location_id", "date", F.col("endpoint").alias("source"), "fetch_id", *settings.WEATHER_MEASURES)
    )


def refresh_ranges(
    decoded: DataFrame,
    locations: DataFrame,
    as_of=settings.AS_OF,
    ahead: int = settings.WEATHER_AHEAD_DAYS,
    first_day=settings.WEATHER_FIRST_DAY,
) -> DataFrame:
    """Per location, the archive days still to fetch (after the last archived day up to
    yesterday, when not empty) and the forecast range from today to today + ``ahead``.

    Forecast payloads never count as archived days.
    """
    last = decoded.where(F.col("endpoint") == "archive").groupBy("location_id").agg(F.max("date").alias("_last"))
    locs = locations.select("location_id").distinct().join(last, "location_id", "left")
    today = F.lit(as_of)
    start = F.coalesce(F.date_add("_last", 1), F.lit(first_day))
    archive = F.struct(F.lit("archive").alias("endpoint"), start.alias("range_start"), F.date_sub(today, 1).alias("range_end"))
    forecast = F.struct(F.lit("forecast").alias("endpoint"), today.alias("range_start"), F.date_add(today, ahead).alias("range_end"))
    rows = locs.select("location_id", F.explode(F.array(archive, forecast)).alias("r")).select("location_id", "r.*")
    return rows.where(F.col("range_start") <= F.col("range_end"))

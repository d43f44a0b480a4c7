"""Declared schemas of the landed tables and a reader that applies them.

Reading with a declared schema keeps jobs stable when a file carries extra columns and
lets Parquet prune columns and push filters before any row reaches a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_DATE, _TS, _B = T.DateType(), T.TimestampNTZType(), T.BooleanType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "facilities": _schema(
        ("facility_id", _L), ("facility_name", _S), ("city", _S), ("state", _S), ("location_id", _L),
        ("latitude", _D), ("longitude", _D), ("opened_on", _DATE), ("beds", _I), ("er_beds", _I),
    ),
    "arrivals": _schema(
        ("encounter_id", _L), ("facility_id", _L), ("arrived_at", _TS), ("specialty", _S),
        ("arrival_hour", _I), ("weekday", _I), ("patient_age", _I), ("patient_sex", _S),
        ("arrival_mode", _S), ("municipality", _S), ("triage_level", _S), ("destination", _S),
        ("discharged_at", _TS), ("loaded_at", _TS),
    ),
    "arrival_extracts": _schema(
        ("encounter_id", _L), ("facility_id", _L), ("arrived_at", _TS), ("specialty", _S),
        ("arrival_hour", _I), ("weekday", _I), ("patient_age", _I), ("arrival_mode", _S),
        ("extracted_at", _TS),
    ),
    "encounter_details": _schema(
        ("encounter_id", _L), ("triage_level", _S), ("triaged_at", _TS), ("chief_complaint", _S),
        ("destination", _S), ("discharged_at", _TS), ("updated_at", _TS),
    ),
    "billing_items": _schema(
        ("item_id", _L), ("encounter_id", _L), ("facility_id", _L), ("entry_date", _DATE),
        ("encounter_type", _S), ("specialty", _S), ("item_code", _L), ("item_description", _S),
        ("revenue_group", _S), ("care_unit", _S), ("quantity", _D), ("amount", _MONEY), ("posted_at", _TS),
    ),
    "weather_payloads": _schema(
        ("fetch_id", _L), ("location_id", _L), ("endpoint", _S), ("requested_start", _DATE),
        ("requested_end", _DATE), ("fetched_at", _TS), ("http_status", _I), ("payload", _S),
    ),
    "forecast_ledger": _schema(
        ("facility_id", _L), ("target_date", _DATE), ("horizon_days", _I), ("model_id", _L),
        ("model_name", _S), ("model_version", _S), ("forecast", _MONEY), ("lower_bound", _MONEY),
        ("upper_bound", _MONEY), ("features_used", _S), ("features_hash", _S), ("generated_at", _TS),
        ("actual", _MONEY), ("abs_error", _MONEY), ("pct_error", T.DecimalType(7, 3)),
        ("actual_updated_at", _TS),
    ),
    "forecast_runs": _schema(
        ("run_id", _L), ("facility_id", _L), ("as_of", _DATE), ("target_date", _DATE), ("horizon_days", _I),
        ("model_name", _S), ("model_version", _S), ("forecast", _MONEY), ("lower_bound", _MONEY),
        ("upper_bound", _MONEY), ("features_used", _S), ("features_hash", _S), ("generated_at", _TS),
    ),
    "revenue_ledger": _schema(
        ("facility_id", _L), ("segment", _S), ("target_date", _DATE), ("horizon_days", _I), ("model_version", _S),
        ("forecast", _MONEY), ("lower_bound", _MONEY), ("upper_bound", _MONEY), ("generated_at", _TS),
        ("actual", _MONEY), ("abs_error", _MONEY), ("pct_error", T.DecimalType(7, 3)), ("actual_updated_at", _TS),
    ),
    "model_registry": _schema(
        ("id", _L), ("model_name", _S), ("version", _S), ("description", _S), ("category", _S),
        ("algorithm", _S), ("model_path", _S), ("card_path", _S), ("train_start", _DATE),
        ("train_end", _DATE), ("n_train_samples", _I), ("test_mae", _D), ("test_mape", _D),
        ("test_rmse", _D), ("n_features", _I), ("status", _S), ("created_by", _S), ("notes", _S),
        ("created_at", _TS),
    ),
    "model_cards": _schema(
        ("card_id", _L), ("model_name", _S), ("version", _S), ("card_path", _S), ("document", _S),
    ),
    "holiday_rules": _schema(
        ("rule_id", _L), ("holiday_name", _S), ("kind", _S), ("month", _I), ("day", _I),
        ("easter_offset", _I), ("first_year", _I), ("last_year", _I), ("scope", _S), ("optional", _B),
    ),
}

def coerce(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` with its types. A value that has no place in its type becomes NULL
    instead of failing the job; ``rejected_values`` counts them."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def rejected_values(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``column, rejected``: how many values of each column ``coerce`` turns into NULL."""
    lost = [F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias(f.name) for f in schema.fields]
    counts = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("rejected")) for f in schema.fields])
    return df.agg(*lost).select(F.inline(counts))


LEDGER_COLUMNS = [f.name for f in SCHEMAS["forecast_ledger"].fields]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))

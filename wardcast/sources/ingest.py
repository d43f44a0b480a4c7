"""Nightly re-extractions of emergency encounters: validate, then append or upsert.

A batch is one ``extracted_at`` value. It holds the encounters that arrived from seven days
before the batch date up to the batch time, so the same encounter shows up in several
batches. Every function here is set-based over any number of batches at once; applying
batches together gives the same rows as applying them one by one in ``extracted_at`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.operators.joins import checked_broadcast, not_stored

LOOKBACK_DAYS = 7
BASE_COLUMNS = ["encounter_id", "facility_id", "arrived_at", "specialty", "arrival_hour", "weekday", "patient_age", "arrival_mode"]


def with_validation(extracts: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Add ``reject_reason``: NULL for a valid row, else why it is quarantined.

    A row is valid when encounter, facility and arrival time are present and the arrival lies in
    [batch date - lookback days at 00:00, extracted_at).
    """
    window_start = F.date_sub(F.to_date("extracted_at"), lookback_days).cast("timestamp_ntz")
    reason = (
        F.when(F.col("encounter_id").isNull(), F.lit("missing encounter_id"))
        .when(F.col("facility_id").isNull(), F.lit("missing facility_id"))
        .when(F.col("arrived_at").isNull(), F.lit("missing arrived_at"))
        .when(F.col("arrived_at") < window_start, F.lit("arrived before the look-back window"))
        .when(F.col("arrived_at") >= F.col("extracted_at"), F.lit("arrived after extraction"))
    )
    return extracts.withColumn("reject_reason", reason)


def quarantine(extracts: DataFrame) -> DataFrame:
    """Extract rows failing validation, with the reason."""
    return with_validation(extracts).where(F.col("reject_reason").isNotNull())


def valid_rows(extracts: DataFrame) -> DataFrame:
    """Valid extract rows with identical copies inside a batch collapsed."""
    return with_validation(extracts).where(F.col("reject_reason").isNull()).drop("reject_reason").dropDuplicates(
        ["encounter_id", "extracted_at"]
    )


def pick_batch_row(valid: DataFrame, latest: bool) -> DataFrame:
    """Per encounter, its row from the earliest (or latest) batch holding a valid row."""
    order = F.desc("extracted_at") if latest else F.asc("extracted_at")
    w = Window.partitionBy("encounter_id").orderBy(order)
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rows_to_append(extracts: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Insert-only load: for encounters not stored yet, the values of the earliest batch that holds
    a valid row, with ``loaded_at`` = that batch's ``extracted_at``."""
    first = pick_batch_row(valid_rows(extracts), latest=False)
    fresh = not_stored(first, stored_ids, ["encounter_id"])
    return fresh.select(*BASE_COLUMNS, F.col("extracted_at").alias("loaded_at"))


def upsert_latest(history: DataFrame, extracts: DataFrame) -> DataFrame:
    """Merge the latest valid extraction of each encounter into the history.

    A winner replaces the extracted columns of a stored row (NULLs included) and keeps the
    columns only the history has; ``loaded_at`` becomes its ``extracted_at``. A winner not yet
    stored becomes a new row. The winners are one week of encounters: after a row-count check they
    are broadcast, so the history is scanned once and not shuffled.
    """
    winners = pick_batch_row(valid_rows(extracts), latest=True).select(
        *[F.col(c).alias(f"_w_{c}") for c in BASE_COLUMNS], F.col("extracted_at").alias("_w_loaded_at")
    ).withColumnRenamed("_w_encounter_id", "encounter_id")
    merged = history.join(checked_broadcast(winners), "encounter_id", "left")
    hit = F.col("_w_loaded_at").isNotNull()
    cols = []
    for c in history.columns:
        if c == "encounter_id":
            cols.append(F.col(c))
        elif c in BASE_COLUMNS:
            cols.append(F.when(hit, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "loaded_at":
            cols.append(F.when(hit, F.col("_w_loaded_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    updated = merged.select(*cols)
    new = not_stored(winners, history, ["encounter_id"])
    new_rows = new.select(
        *[
            (F.col(c) if c == "encounter_id" else F.col(f"_w_{c}")).alias(c) if c in BASE_COLUMNS
            else (F.col("_w_loaded_at").alias(c) if c == "loaded_at" else F.lit(None).cast(history.schema[c].dataType).alias(c))
            for c in history.columns
        ]
    )
    return updated.unionByName(new_rows)


def enrich(extracts: DataFrame, details: DataFrame) -> DataFrame:
    """Join each extracted encounter (its latest batch row) 1:1 with its supplementary record.

    ``detail_status`` is 'matched' for exactly one record, 'duplicate' for several, 'missing'
    for none; only matched rows carry the record's values. Text is kept as stored.
    """
    base = pick_batch_row(extracts.where(F.col("encounter_id").isNotNull()), latest=True).select(
        "encounter_id", "facility_id", "arrived_at", "specialty", "extracted_at"
    )
    per_key = details.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct("triage_level", "triaged_at", "chief_complaint", "destination", "discharged_at")).alias("_d"),
    )
    joined = base.join(per_key, "encounter_id", "left")
    status = F.when(F.col("_n").isNull(), "missing").when(F.col("_n") == 1, "matched").otherwise("duplicate")
    matched = F.col("_n") == 1
    fields = ["triage_level", "triaged_at", "chief_complaint", "destination", "discharged_at"]
    return joined.select(
        "encounter_id", "facility_id", "arrived_at", "specialty", "extracted_at",
        *[F.when(matched, F.col(f"_d.{f}")).alias(f) for f in fields],
        status.alias("detail_status"),
    )


def duplicate_details(details: DataFrame) -> DataFrame:
    """Supplementary records whose encounter number is not unique (the key-uniqueness check)."""
    return details.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > 1)


def orphan_details(extracts: DataFrame, details: DataFrame) -> DataFrame:
    """Supplementary records that match no extracted encounter."""
    return details.join(extracts.select("encounter_id").distinct(), "encounter_id", "left_anti")

"""Nightly load jobs for the arrivals history and its supplementary records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcast.session import run_folder
from wardcast.sources import ingest
from wardcast.sources.snapshot import read_snapshot, write_snapshot
from wardcast.sources.tables import SCHEMAS, read_table

APPEND_COLUMNS = ingest.BASE_COLUMNS + ["loaded_at"]
_APPLIED = T.StructType([T.StructField("batch", T.TimestampNTZType()), T.StructField("appended", T.LongType())])


def _batch_key(col: str = "extracted_at") -> F.Column:
    return F.date_format(F.col(col), "yyyyMMddHHmmssSSS")


def _applied_batches(spark: SparkSession, state: str) -> DataFrame:
    try:
        return spark.read.schema(_APPLIED).json(f"{state}/applied_batches")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _APPLIED)
        raise


def _appended(spark: SparkSession, state: str) -> DataFrame:
    schema = T.StructType([SCHEMAS["arrivals"][c] for c in APPEND_COLUMNS] + [T.StructField("batch", T.StringType())])
    try:
        return spark.read.schema(schema).parquet(f"{state}/appended")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return spark.createDataFrame([], schema)
        raise


def ingest_extracts(spark: SparkSession, arrivals: DataFrame, extracts: DataFrame, state: str) -> DataFrame:
    """Apply every extract batch not applied yet, insert-only, and return the rows appended now.

    Quarantined rows and appended rows are written per batch with dynamic partition overwrite,
    and the applied batches are logged last. A run that dies before the log is written is
    simply redone: it overwrites the same batch partitions, so nothing is appended twice.
    """
    applied = _applied_batches(spark, state).select("batch")
    pending = extracts.join(applied, extracts["extracted_at"] == applied["batch"], "left_anti")
    keys = sorted(r[0] for r in pending.select(_batch_key().alias("batch")).distinct().collect())
    if not keys:
        return _appended(spark, state).limit(0).select(*APPEND_COLUMNS)
    # Rows appended by earlier batches; partitions of the pending batches are being redone.
    previous = _appended(spark, state).where(~F.col("batch").isin(keys))
    stored = arrivals.select("encounter_id").unionByName(previous.select("encounter_id"))
    rows = ingest.rows_to_append(pending, stored).withColumn("batch", _batch_key("loaded_at"))
    (
        ingest.quarantine(pending).withColumn("batch", _batch_key())
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
        .parquet(f"{state}/quarantine")
    )
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{state}/appended")
    written = _appended(spark, state).where(F.col("batch").isin(keys))
    log = pending.select(F.col("extracted_at").alias("batch")).distinct().join(
        written.groupBy(F.col("loaded_at").alias("batch")).agg(F.count(F.lit(1)).alias("appended")), "batch", "left"
    ).fillna(0, subset=["appended"])
    log.coalesce(1).write.mode("append").json(f"{state}/applied_batches")
    return written.select(*APPEND_COLUMNS)


def appended_arrivals(spark: SparkSession, state: str) -> DataFrame:
    """All rows that loads with this ``state`` have appended so far."""
    return _appended(spark, state).select(*APPEND_COLUMNS)


def arrivals_ingest(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Nightly insert-only load: append encounters not stored yet, from their earliest valid batch."""
    state = state or run_folder(spark, "arrivals_ingest")
    return ingest_extracts(spark, read_table(spark, base, "arrivals"), read_table(spark, base, "arrival_extracts"), state)


def arrivals_upsert_latest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Alternative load: the latest valid extraction of each encounter replaces the stored values.
    The merged history is published as a new snapshot; invalid rows are quarantined."""
    root = root or run_folder(spark, "arrivals_upsert_latest")
    extracts = read_table(spark, base, "arrival_extracts")
    write_snapshot(ingest.quarantine(extracts), root, "extract_quarantine")
    merged = ingest.upsert_latest(read_table(spark, base, "arrivals"), extracts)
    write_snapshot(merged, root, "arrivals")
    return read_snapshot(spark, root, "arrivals")


def encounter_enrichment(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each extracted encounter joined 1:1 with its supplementary record, flagging missing and
    ambiguous records. The key-uniqueness check (encounters with several records) and the
    records that match no encounter are published as report snapshots."""
    root = root or run_folder(spark, "encounter_enrichment")
    extracts, details = read_table(spark, base, "arrival_extracts"), read_table(spark, base, "encounter_details")
    write_snapshot(ingest.duplicate_details(details), root, "duplicate_details")
    write_snapshot(ingest.orphan_details(extracts, details), root, "orphan_details")
    return ingest.enrich(extracts, details)


def arrivals_snapshot(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Export the arrivals history, with declared types and a parsed arrival date, as a snapshot
    for exploration and training (replacing the previous one only after a complete write)."""
    root = root or run_folder(spark, "arrivals_snapshot")
    arrivals = read_table(spark, base, "arrivals")
    cols = arrivals.columns
    out = arrivals.select(*cols[:3], F.to_date("arrived_at").alias("arrival_date"), *cols[3:])
    write_snapshot(out, root, "arrivals_snapshot")
    return read_snapshot(spark, root, "arrivals_snapshot")

"""Structured Streaming over landed extract batches.

The daily counts read extract files as they land. The ledger is scored batch by batch: it reads
the markers that ``land_batch`` writes after all files of a batch, so a day is never scored from a
part of its encounters. Their progress lives in a checkpoint folder, and
every sink write is keyed by the micro-batch id, so a restart replays at most the batch that
was in flight and overwrites its own output: nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators.ledger import KEY
from wardcast.sources import ingest
from wardcast.sources.snapshot import current_path, read_snapshot, write_snapshot
from wardcast.sources.tables import LEDGER_COLUMNS, SCHEMAS

HISTORY_COLUMNS = ["encounter_id", "facility_id", "arrived_at", "specialty"]


def read_batches(spark: SparkSession, landing: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The landed extract batches as a stream with the declared extract schema. A backlog comes in
    micro-batches of about ``bytes_per_trigger``, oldest files first."""
    return (
        spark.readStream.schema(SCHEMAS["arrival_extracts"])
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(landing)
    )


def first_accepted(extracts: DataFrame, late_days: int = 7) -> DataFrame:
    """``encounter_id, facility_id, date`` of each encounter's earliest accepted extraction. A row is
    accepted when it arrived at most ``late_days`` before its extraction."""
    accepted = extracts.where(F.col("arrived_at") >= F.col("extracted_at") - F.expr(f"INTERVAL {late_days} DAYS"))
    first = accepted.groupBy("encounter_id").agg(F.min(F.struct("extracted_at", "arrived_at", "facility_id")).alias("first"))
    return first.select("encounter_id", "first.facility_id", F.to_date("first.arrived_at").alias("date"))


def run_daily_counts(
    spark: SparkSession, landing: str, checkpoint: str, table: str, late_days: int = 7, bytes_per_trigger: int = 1 << 30
) -> None:
    """Run the daily arrival count over everything landed so far (available-now trigger).

    Each micro-batch stores the encounters it counts below ``table``, so that none counts again, and
    adds them to the daily table, which holds one row per facility and day and is published anew.
    The table knows its last batch, so a batch replayed after a restart is not added twice.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        published = current_path(session, table, "daily")
        held = session.read.parquet(published) if published else None
        last = held.agg(F.max("batch_id")).first()[0] if published else None
        if last is not None and last >= batch_id:
            return
        new, counted = first_accepted(batch, late_days), _written(session, f"{table}/counted", batch_id)
        if counted is not None:
            seen = counted.select(F.col("encounter_id").alias("_seen"))
            new = new.join(seen, F.col("encounter_id").eqNullSafe(F.col("_seen")), "left_anti")
        # A replayed batch stores the same encounters once more, in a folder of its own.
        path = f"{table}/counted/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        new.write.parquet(path)
        inc = session.read.schema(new.schema).parquet(path).groupBy("facility_id", "date").agg(F.count(F.lit(1)).alias("arrivals"))
        if held is not None:
            inc = held.drop("batch_id").unionByName(inc).groupBy("facility_id", "date").agg(F.sum("arrivals").alias("arrivals"))
        write_snapshot(inc.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table, "daily")

    query = (
        read_batches(spark, landing, bytes_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_table(spark: SparkSession, table: str) -> DataFrame:
    """The daily table as last published: arrivals per facility and day."""
    return read_snapshot(spark, table, "daily").drop("batch_id")


def land_batch(batch: DataFrame, landing: str, name: str) -> None:
    """Land one extract batch below ``landing``: all its files first, then the marker that it is complete."""
    batch.write.parquet(f"{landing}/batches/{name}")
    batch.sparkSession.createDataFrame([(name,)], "batch string").coalesce(1).write.mode("append").json(f"{landing}/complete")


def run_backfill_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    state: str,
    arrivals: DataFrame,
    ledger: DataFrame,
    batches_per_trigger: int = 1000,
) -> None:
    """Score the ledger as complete extract batches come in.

    The result is that of taking each batch B in order: append B's unseen encounters to the history
    (insert-only), then backfill the ledger left by the previous batch with as_of = date of B and
    now = B's extraction time. A backlog of batches is worked off together, so the history is read
    once for all of them. Only the appended encounters and the rows scored now are written, under
    the micro-batch id.
    """
    from wardcast.plans.ledger import backfill_batches

    def process(markers: DataFrame, batch_id: int) -> None:
        paths = [f"{landing}/batches/{r['batch']}" for r in markers.distinct().collect()]
        if not paths:
            return
        extracts = spark.read.schema(SCHEMAS["arrival_extracts"]).parquet(*paths)
        stamps = sorted(r[0] for r in extracts.select("extracted_at").distinct().collect() if r[0])
        if not stamps:
            return
        history = arrivals.select(*HISTORY_COLUMNS)
        before = _written(spark, f"{state}/appended", batch_id)
        if before is not None:
            history = history.unionByName(before.select(*HISTORY_COLUMNS))
        path = f"{state}/appended/batch_id={batch_id}"
        ingest.rows_to_append(extracts, history.select("encounter_id")).write.mode("overwrite").parquet(path)
        scored = backfill_batches(_ledger_after(spark, ledger, state, batch_id), history, spark.read.parquet(path), stamps)
        scored.where("updated").select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{state}/scored/batch_id={batch_id}")

    query = (
        spark.readStream.schema("batch string").option("maxFilesPerTrigger", batches_per_trigger).json(f"{landing}/complete")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _written(spark: SparkSession, root: str, below: int | None) -> DataFrame | None:
    """What the micro-batches before ``below`` (None: all) wrote under ``root``, if any did."""
    try:
        rows = spark.read.parquet(root)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return (rows if below is None else rows.where(F.col("batch_id") < below)).drop("batch_id")


def _ledger_after(spark: SparkSession, ledger: DataFrame, state: str, below: int | None) -> DataFrame:
    """``ledger`` with the rows that the micro-batches before ``below`` scored in place of the open ones."""
    ledger = ledger.select(*LEDGER_COLUMNS)
    scored = _written(spark, f"{state}/scored", below)
    if scored is None:
        return ledger
    keys = scored.select(*(F.col(c).alias(f"_{c}") for c in KEY))
    same = F.col("actual").isNull()
    for c in KEY:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return ledger.join(keys, same, "left_anti").unionByName(scored.select(*LEDGER_COLUMNS))


def final_ledger(spark: SparkSession, state: str, ledger: DataFrame) -> DataFrame:
    """``ledger`` as all processed batches left it."""
    return _ledger_after(spark, ledger, state, None)

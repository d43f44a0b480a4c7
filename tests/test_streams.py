"""Streams over landed batches give the same result wherever they stop and however a backlog is cut."""

import datetime as dt

from pyspark.sql import functions as F

from wardcast.plans.ledger import backfill
from wardcast.sources import ingest
from wardcast.sources.tables import LEDGER_COLUMNS, read_table
from wardcast.streaming import nightly


def test_backfill_stream_scores_complete_batches_only(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    arrivals, extracts, ledger = (read_table(spark, base, t) for t in ("arrivals", "arrival_extracts", "forecast_ledger"))
    stamps = [r[0] for r in extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()][-3:]
    batches = [extracts.where(F.col("extracted_at") == F.lit(s)) for s in stamps]

    # Batch by batch without a stream.
    cols = nightly.HISTORY_COLUMNS
    history, expected = arrivals.select(*cols), ledger
    for stamp, batch in zip(stamps, batches):
        history = history.unionByName(ingest.rows_to_append(batch, history.select("encounter_id")).select(*cols))
        expected = backfill(expected, history, stamp.date(), stamp).select(*LEDGER_COLUMNS)
    expected = sorted(map(str, expected.collect()))
    assert expected != sorted(map(str, ledger.select(*LEDGER_COLUMNS).collect()))

    for files in (1, 3):
        run = str(tmp_path / f"files-{files}")
        for i, batch in enumerate(batches):
            nightly.land_batch(batch.repartition(files), f"{run}/landing", str(i))
            if i != 1:  # stops after the first batch and goes on with two more
                nightly.run_backfill_stream(spark, f"{run}/landing", f"{run}/checkpoint", f"{run}/state", arrivals, ledger)
        assert sorted(map(str, nightly.final_ledger(spark, f"{run}/state", ledger).collect())) == expected
        assert len(list((tmp_path / f"files-{files}" / "checkpoint" / "commits").glob("[0-9]*"))) == 2  # the backlog in one go


def test_daily_counts_take_each_encounter_once_however_the_backlog_is_cut(spark, tmp_path):
    day = lambda d, hour=1: dt.datetime(2026, 4, d, hour)
    nights = [
        [(1, 7, day(9), day(10)), (2, 7, day(9), day(10)), (3, 7, day(1), day(10))],  # 3 came too late
        [(1, 7, day(10), day(11)), (4, 8, day(10), day(11)), (4, 8, day(10), day(11))],
        [(4, 8, day(11), day(12)), (5, 7, day(9), day(12)), (2, 8, day(11), day(12))],
    ]
    columns = "encounter_id long, facility_id long, arrived_at timestamp_ntz, extracted_at timestamp_ntz"
    expected = [(7, dt.date(2026, 4, 9), 3), (8, dt.date(2026, 4, 10), 1)]
    for size, batches in ((1 << 30, 2), (1, 3)):
        run = str(tmp_path / str(size))
        for i, rows in enumerate(nights):
            spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{run}/landing/{i}")
            if i != 1:  # stops after the first night and goes on with two more
                nightly.run_daily_counts(spark, f"{run}/landing/*", f"{run}/checkpoint", f"{run}/daily", bytes_per_trigger=size)
        assert sorted(map(tuple, nightly.daily_table(spark, f"{run}/daily").collect())) == expected
        assert len(list((tmp_path / str(size) / "checkpoint" / "commits").glob("[0-9]*"))) == batches

"""Session settings and the shared folder jobs write their snapshots to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "wardcast", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE is on so small shuffles coalesce and skewed joins split at run time; the UI is off.
    On a cluster, size ``shuffle_partitions`` to the data (about 128 MB per partition) and
    set ``spark.checkpoint.dir`` to a shared folder.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    Checkpoints, snapshots and model files go below it. Only a local-mode session without
    the setting gets a fresh folder of its own; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="wardcast-")
    sc.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared work root and read back, so that what follows doesn't
    compute it again, also after an executor is lost."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A path for one run of ``job`` below the shared work root; what writes there creates it."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"

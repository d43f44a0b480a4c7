"""Partitioned reads of a warehouse table over JDBC.

Spark splits the read into ``num_partitions`` range queries on ``column`` between ``lower`` and
``upper``; the first range also takes values below ``lower`` and NULLs, the last values above
``upper``, so no row is missed or read twice whatever the bounds. Dates and timestamps are
valid partition columns, e.g. the arrival time of the arrivals history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardcast.sources.tables import coerce


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower,
    upper,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias) in ranges of ``column``.

    With ``schema`` the result has the declared types (see ``coerce``), so downstream jobs see the
    same columns whether they read Parquet snapshots or the warehouse.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(num_partitions))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df if schema is None else coerce(df, schema)

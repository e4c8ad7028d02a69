"""Relational tables over JDBC: append in batches and read back with the filter pushed down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 500,
                properties: dict | None = None) -> None:
    """Append ``df`` to ``table``; each executor inserts in batches of ``batch_size`` rows."""
    (df.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read ``table``; with a partition column the read is split into parallel range scans.
    Filters applied afterwards are pushed into the database's WHERE clause."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})

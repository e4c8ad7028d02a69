"""A fact store keyed by document, kept in a fixed number of hash buckets.

A store of many millions of documents can't have a partition per document. A load rewrites only the
buckets that its documents fall into, as a new run folder with one ``bucket=N`` folder each. A run
counts once Spark has committed it, and readers take every bucket from its latest committed run, so
a load that stops part way changes nothing and a reader never sees half of one. Superseded bucket
folders stay until whoever owns the store removes them.

The number of buckets is part of the path and stays as it is for the life of a store. One load may
write to a store at a time.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import child_folders, committed_runs

BUCKETS = 256
KEY = "doc_id"


def _layout(spark: SparkSession, path: str, buckets: int) -> tuple[str, int]:
    """The folder that holds the runs, and the store's number of buckets."""
    found = [name for name in child_folders(spark, path) if name.startswith("buckets-")]
    buckets = int(found[0].removeprefix("buckets-")) if found else buckets
    return f"{path.rstrip('/')}/buckets-{buckets}", buckets


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")


def _current_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The latest committed folder of every bucket; there are never more than buckets."""
    return {int(name.removeprefix("bucket=")): f"{run}/{name}" for run in committed_runs(spark, root)
            for name in child_folders(spark, run) if name.startswith("bucket=")}


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored rows."""
    folders = _current_folders(spark, _layout(spark, path, BUCKETS)[0])
    return _read(spark, list(folders.values()), schema)


def _read(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_documents(batch: DataFrame, path: str, schema: T.StructType, buckets: int = BUCKETS) -> None:
    """Replace the stored rows of every document in ``batch`` by its rows there.

    ``batch`` is computed several times, so it should come from written tables. Other documents keep
    their rows.
    """
    spark = batch.sparkSession
    root, buckets = _layout(spark, path, buckets)
    documents = batch.select(KEY).distinct()
    touched = {r[0] for r in documents.select(_bucket(buckets)).distinct().collect()}
    if not touched:
        return
    folders = [folder for bucket, folder in _current_folders(spark, root).items() if bucket in touched]
    kept = _read(spark, folders, schema).join(documents, KEY, "left_anti")
    rows = kept.unionByName(batch.select(*schema.fieldNames())).withColumn("bucket", _bucket(buckets))
    # A document's pages spread over tasks, so that one large document is no large task.
    spread = F.pmod(F.xxhash64("page_number"), F.lit(8))
    (rows.repartition("bucket", spread).write.mode("errorifexists").partitionBy("bucket")
     .parquet(f"{root}/run-{int(time.time() * 1000):015d}"))

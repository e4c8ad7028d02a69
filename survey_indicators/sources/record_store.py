"""A store of API records: one current row per collection and id, however often it was fetched.

Every load merges the records of new responses into the stored ones and writes the result as a new
version. A version counts once its row in ``commits`` is written, so a load that stops part way changes
nothing. Older versions stay until whoever owns the store removes them. One load may write at a time.

The row of a record comes from its latest fetch. Of responses for the same page at the same time the
one with the greatest body counts, so the store also keeps the bodies that its records come from, each
once. That makes the stored rows the same however responses are split into loads, in any order.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .api import PAGE_KEY, integer_field, page_records, succeeded
from .store import committed_runs

RESPONSE = [*PAGE_KEY, "fetched_at", "body_hash"]
_PLACE = T.StructType().add("collection", "string").add("page", "integer").add("fetched_at", "timestamp").add("body_hash", "string")
BODIES = T.StructType(list(_PLACE.fields)).add("body", "string")
UNIDENTIFIED = T.StructType(list(_PLACE.fields)).add("item_index", "integer").add("record", "string")
RECORDS = T.StructType(list(UNIDENTIFIED.fields)).add("id", "long").add("first_fetched_at", "timestamp")


def _stored(spark: SparkSession, path: str, part: str, schema: T.StructType) -> DataFrame:
    """The latest committed version of one of the store's tables."""
    commits = committed_runs(spark, f"{path}/commits")
    if not commits:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{part}/{commits[-1].rsplit('/', 1)[1]}")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The stored records."""
    return _stored(spark, path.rstrip("/"), "records", RECORDS).select(
        "collection", "id", "page", "record", "first_fetched_at", F.col("fetched_at").alias("last_fetched_at"))


def read_unidentified(spark: SparkSession, path: str) -> DataFrame:
    """The records without an integer id, which no later fetch can update, by the place they came from."""
    return _stored(spark, path.rstrip("/"), "unidentified", UNIDENTIFIED).drop("body_hash")


def _body_ranks(bodies: DataFrame) -> DataFrame:
    """The order of different bodies that one page had at one time. Other bodies are never shuffled."""
    place = RESPONSE[:-1]
    several = (bodies.groupBy(*place).agg(F.collect_set("body_hash").alias("hashes")).where(F.size("hashes") > 1)
               .select(*place, F.explode("hashes").alias("body_hash")))
    tied = bodies.join(several, RESPONSE, "left_semi").dropDuplicates(RESPONSE)
    return tied.select(*RESPONSE, F.row_number().over(Window.partitionBy(*place).orderBy("body")).alias("body_rank"))


def merge_records(records: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row per collection and id: the latest record, and the first time that the id was fetched."""
    last = F.max(F.struct("fetched_at", "page", "body_rank", "item_index", "body_hash", "record")).alias("last")
    merged = records.join(ranks, RESPONSE, "left").groupBy("collection", "id").agg(last, F.min("first_fetched_at").alias("first_fetched_at"))
    return merged.select("collection", "last.page", "last.fetched_at", "last.body_hash", "last.item_index", "last.record", "id", "first_fetched_at")


def load_responses(responses: DataFrame, path: str) -> None:
    """Merge the records of all successful ``responses`` into the store at ``path``."""
    spark, path = responses.sparkSession, path.rstrip("/")
    version = f"run-{int(time.time() * 1000):015d}"
    # The same response landed again adds nothing.
    landed = succeeded(responses).select(*PAGE_KEY, "fetched_at", F.sha2("body", 256).alias("body_hash"), "body").dropDuplicates(RESPONSE)
    bodies = landed.unionByName(_stored(spark, path, "bodies", BODIES))
    found = page_records(landed, "body_hash").select(
        *RESPONSE, F.col("item_index").cast("int"), integer_field("id").alias("id"), F.to_json("record").alias("record"))

    named = found.where("id is not null").withColumn("first_fetched_at", F.col("fetched_at"))
    records = merge_records(named.unionByName(_stored(spark, path, "records", RECORDS)), _body_ranks(bodies))
    records.write.parquet(f"{path}/records/{version}")
    written = spark.read.schema(RECORDS).parquet(f"{path}/records/{version}")

    unnamed = found.where("id is null").drop("id").unionByName(_stored(spark, path, "unidentified", UNIDENTIFIED))
    unnamed.dropDuplicates([*RESPONSE, "item_index"]).write.parquet(f"{path}/unidentified/{version}")
    bodies.join(written, RESPONSE, "left_semi").dropDuplicates(RESPONSE).write.parquet(f"{path}/bodies/{version}")
    written.agg(F.count(F.lit(1)).alias("n_records")).write.parquet(f"{path}/commits/{version}")

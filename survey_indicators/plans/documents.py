"""From the words of report documents to stored facts in one run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks, load
from ..schemas import DOCUMENT_STORE
from ..session import work_dir
from ..sources import document_store
from .extraction import FACT_SCHEMA, extract_market_indicators
from .loading import DEFAULT_LOAD_TIME, require_equal_counts


@dataclass
class DocumentLoad:
    """The stored table, and the documents that were left out, with the reasons."""

    table: DataFrame
    rejected: DataFrame


def load_documents_into(facts: DataFrame, store_path: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                        buckets: int = document_store.BUCKETS) -> DocumentLoad:
    """Gate every document of the extracted ``facts`` and store the facts of those that pass.

    The gate is decided and written before the store is touched. Rejected documents keep what an
    earlier load stored. ``facts`` should be a written table, as it is read several times.
    """
    spark = facts.sparkSession
    path = work_dir(spark, "document-gate")
    checks.document_load_gate(facts).write.parquet(path)
    gate = spark.read.parquet(path)
    passed = gate.where("passed").select("doc_id")
    batch = load.stored_document_rows(facts.join(passed, "doc_id", "left_semi"), load_time)
    document_store.replace_documents(batch, store_path, DOCUMENT_STORE, buckets)
    table = document_store.read_documents(spark, store_path, DOCUMENT_STORE)
    require_equal_counts(batch, table.join(passed, "doc_id", "left_semi"), ["doc_id"])
    return DocumentLoad(table, gate.where("not passed").select("doc_id", "reasons"))


def load_report_documents(spark: SparkSession, base_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                          store_path: str | None = None) -> DataFrame:
    """Extract the facts of all report documents, store those of documents that pass the gate, and
    return the stored table. The store is a fresh one unless ``store_path`` names another."""
    extracted = work_dir(spark, "extracted-documents")
    extract_market_indicators(spark, base_dir).write.parquet(extracted)
    facts = spark.read.schema(FACT_SCHEMA).parquet(extracted)
    return load_documents_into(facts, store_path or work_dir(spark, "document-store"), load_time).table

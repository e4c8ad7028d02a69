"""Profiling jobs over landed API responses, and the load of their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import harvest, profile
from ..session import work_dir
from ..sources import record_store
from ..sources.tables import read_table


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def current_response_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed page: its current version, fetch count and record count."""
    return profile.current_response_pages(_responses(spark, base_dir))


def unnest_response_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of the current pages, with its integer id and JSON text."""
    return profile.unnest_records(_responses(spark, base_dir))


def collection_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record total each collection declares, or that none is available."""
    return profile.collection_totals(_responses(spark, base_dir))


def value_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each candidate status, candidate source and pipeline stage."""
    return profile.value_distribution(_responses(spark, base_dir))


def fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of records passing each profiled field's fill test."""
    return profile.fill_rates(_responses(spark, base_dir))


def field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection, field and JSON type: records and an example."""
    return profile.field_profile(_responses(spark, base_dir))


def client_display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """A display name for each client record."""
    return profile.client_display_names(_responses(spark, base_dir))


def sample_first_records(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` records of each collection in page order."""
    return profile.sample_first_records(_responses(spark, base_dir), n)


def response_landing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection: fetches, refetches, failures, current pages, records, declared total."""
    return profile.response_landing_audit(_responses(spark, base_dir))


def collection_type_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record fields whose JSON type varies within a collection."""
    return profile.collection_type_drift(_responses(spark, base_dir))


def approx_field_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values per collection and field (exact when small)."""
    return profile.approx_field_cardinality(_responses(spark, base_dir))


def profile_api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One long profile of the landed API collections."""
    return profile.profile_api_responses(_responses(spark, base_dir))


def api_harvest_gaps(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the record ranges that no landed page covers, and the pages that hold fewer records than
    asked for, as ``gaps`` and ``short_pages`` below ``out_dir``; return the gaps."""
    out_dir = (out_dir or work_dir(spark, "harvest-gaps")).rstrip("/")
    gaps, short = harvest.harvest_gaps(read_table(spark, base_dir, "api_requests"), _responses(spark, base_dir))
    short.write.mode("overwrite").parquet(f"{out_dir}/short_pages")
    gaps.write.mode("overwrite").parquet(f"{out_dir}/gaps")
    return spark.read.schema(gaps.schema).parquet(f"{out_dir}/gaps")


def candidate_overview(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per landed candidate, and the records whose candidate never landed, as
    ``candidates`` and ``unmatched`` below ``out_dir``; return the candidates."""
    out_dir = (out_dir or work_dir(spark, "candidate-overview")).rstrip("/")
    records = harvest.candidate_records(_responses(spark, base_dir))
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    candidates, unmatched = harvest.candidate_overview(spark.read.schema(records.schema).parquet(f"{out_dir}/records"))
    unmatched.write.mode("overwrite").parquet(f"{out_dir}/unmatched")
    candidates.write.mode("overwrite").parquet(f"{out_dir}/candidates")
    return spark.read.schema(candidates.schema).parquet(f"{out_dir}/candidates")


def load_api_records(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Load the records of all landed responses, and return the stored table with one row per record.

    The store is a fresh one unless ``store_path`` names another."""
    store_path = store_path or work_dir(spark, "api-records")
    record_store.load_responses(_responses(spark, base_dir), store_path)
    return record_store.read_records(spark, store_path)

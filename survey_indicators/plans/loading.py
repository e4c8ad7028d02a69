"""Loading jobs: gate each source, upsert its metadata, replace its stored rows, verify.

Order of writes for a market load: the gate is decided first and nothing is written for a
failing source; the registry snapshot is written before any fact, so stored facts never
point at a missing source; each loaded source's partition is then replaced in one job, and
the counts are verified from a fresh read of the store. Loading the same input twice gives
the same stored rows apart from ids.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import clean_pct
from ..operators import checks, history, load, metrics, report
from ..schemas import (GLOBAL_STORE, LOAD_HISTORY, MARKET_STORE, REQUIRED_FACT_COLUMNS, REQUIRED_GLOBAL_COLUMNS,
                       SOURCE_REGISTRY)
from ..session import checkpoint_root, work_dir
from ..sources import csv_io, store
from ..sources.store import committed_runs
from ..sources.tables import landed_columns, read_table, require_columns
from .validation import run_validation

DEFAULT_LOAD_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


# Columns without which a load would replace figures with NULLs.
REQUIRED_COLUMNS = {"market_facts": REQUIRED_FACT_COLUMNS, "global_facts": REQUIRED_GLOBAL_COLUMNS}


@dataclass
class LoadResult:
    """The stored table; rows removed and written per loaded source; the rejected sources with
    reasons; and the counts of the stored table."""

    table: DataFrame
    counts: DataFrame
    rejected: DataFrame
    verification: DataFrame


def _registry_dir(store_root: str) -> str:
    return f"{store_root.rstrip('/')}/source_registry"


def current_registry(spark: SparkSession, store_root: str, initial: DataFrame) -> DataFrame:
    """The latest committed registry snapshot under ``store_root``, else ``initial``."""
    runs = committed_runs(spark, _registry_dir(store_root))
    if not runs:
        return initial
    return spark.read.schema(SOURCE_REGISTRY).parquet(runs[-1])


def write_registry(registry: DataFrame, store_root: str) -> DataFrame:
    """Write a new registry snapshot under ``store_root`` and return it as written."""
    path = f"{_registry_dir(store_root)}/run-{int(time.time() * 1000):015d}"
    registry.select(*load.REGISTRY_COLUMNS).write.mode("errorifexists").parquet(path)
    return registry.sparkSession.read.schema(SOURCE_REGISTRY).parquet(path)


def _next_id(table: DataFrame) -> int:
    m = table.agg(F.max("id")).first()[0]
    return int(m) + 1 if m is not None else 1


def require_equal_counts(expected: DataFrame, stored: DataFrame, keys: list[str]) -> None:
    """Raise if the two tables don't have equally many rows of each key; NULL is a key too."""
    signed = expected.select(*keys, F.lit(1).alias("n")).unionByName(stored.select(*keys, F.lit(-1).alias("n")))
    wrong = signed.groupBy(*keys).agg(F.sum("n").alias("missing_rows")).where("missing_rows != 0").limit(5).collect()
    if wrong:
        raise RuntimeError(f"stored rows differ from loaded rows, for instance {wrong}")


def _new_run(folder: str) -> str:
    return f"{folder.rstrip('/')}/run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All recorded loads: source_code, load_time, removed_rows, written_rows."""
    runs = committed_runs(spark, path)
    return spark.read.schema(LOAD_HISTORY).parquet(*runs) if runs else spark.createDataFrame([], LOAD_HISTORY)


def add_to_history(loads: DataFrame, path: str) -> DataFrame:
    """Record the ``loads`` that the history at ``path`` doesn't have yet, and return it.

    Recorded loads never change: new ones go into files of their own.
    """
    spark = loads.sparkSession
    new = loads.join(read_history(spark, path), ["source_code", "load_time"], "left_anti")
    new.select(*LOAD_HISTORY.fieldNames()).write.mode("errorifexists").parquet(_new_run(path))
    return read_history(spark, path)


def source_load_history(spark: SparkSession, base_dir: str, history_path: str | None = None,
                        until: dt.datetime | None = None) -> DataFrame:
    """Replay the landed facts as nightly loads, up to ``until``, and record those that completed."""
    sources = read_table(spark, base_dir, "source_registry").select("source_code").union(
        read_table(spark, base_dir, "source_updates").select("source_code"))
    loads = history.nightly_loads(read_table(spark, base_dir, "market_facts"), sources)
    if until is not None:
        loads = loads.where(F.col("load_time") <= F.lit(until))
    return add_to_history(loads, history_path or work_dir(spark, "load-history"))


def load_column_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed fact table, the columns it lacks that its load needs, and whether it may be loaded."""
    rows = []
    for table, columns in REQUIRED_COLUMNS.items():
        landed = landed_columns(spark, base_dir, table)
        missing = [c for c in columns if c not in landed]
        rows.append((table, missing, not missing))
    return spark.createDataFrame(rows, "table_name string, missing_columns array<string>, passed boolean")


def _listed(decision: DataFrame, reasons: Column, store_root: str, table: str) -> DataFrame:
    """The rejected sources with their reasons, written below the store's root."""
    path = _new_run(f"{store_root.rstrip('/')}/rejected_{table}")
    decision.filter(~F.col("loaded")).select("source_code", reasons.alias("reasons")).write.parquet(path)
    return decision.sparkSession.read.schema("source_code string, reasons string").parquet(path)


def load_market_facts_into(facts: DataFrame, registry: DataFrame, updates: DataFrame,
                           store_root: str,
                           load_time: dt.datetime = DEFAULT_LOAD_TIME) -> LoadResult:
    """Gate every source, upsert the registry, then replace the passing sources' partitions
    of the store under ``store_root``. The rejected sources and the history of loads are kept
    there too."""
    spark = facts.sparkSession
    checkpoint_root(spark)
    registry = current_registry(spark, store_root, registry)
    gate = checks.market_load_gate(metrics.key_stats(facts))
    meta = (registry.select("source_code").union(updates.select("source_code")).distinct()
            .withColumn("has_metadata", F.lit(True)))
    decision = (gate.join(meta, "source_code", "left")
               .withColumn("has_metadata", F.coalesce(F.col("has_metadata"), F.lit(False)))
               .withColumn("loaded", F.col("passed") & F.col("has_metadata"))
               .checkpoint(eager=True))
    reasons = F.concat_ws("; ",
                          F.when(F.col("n_unexplained") > 0, F.lit("unexplained missing values")),
                          F.when(F.col("n_out_of_range") > 0, F.lit("values outside 0 to 100")),
                          F.when(F.col("n_duplicate_rows") > 0, F.lit("repeated keys")),
                          F.when(~F.col("has_metadata"), F.lit("no source metadata")))
    rejected = _listed(decision, reasons, store_root, "market_facts")
    loaded = decision.filter("loaded").select("source_code")
    # A rejected source keeps its metadata as it is.
    new_registry = write_registry(load.upsert_source_metadata(
        registry, updates.join(loaded, "source_code", "left_semi"), load_time), store_root)
    path = f"{store_root.rstrip('/')}/market_facts"
    batch = facts.join(loaded, "source_code", "left_semi")
    first_id = _next_id(store.read_store(spark, path, MARKET_STORE))
    counts = store.replace_sources(load.stored_market_rows(batch, new_registry, load_time, first_id), path, MARKET_STORE, loaded)
    table = store.read_store(spark, path, MARKET_STORE)
    require_equal_counts(batch, table.join(loaded, "source_code", "left_semi"), ["source_code"])
    add_to_history(counts.withColumn("load_time", F.lit(load_time).cast("timestamp")), f"{store_root.rstrip('/')}/load_history")
    verification = metrics.verify_market_load(metrics.key_stats(
        table.select("source_code", "country_code", "indicator_code",
                     F.col("value_pct").cast("double").alias("value_pct"),
                     F.col("global_avg_pct").cast("double").alias("global_avg_pct"),
                     "extraction_note")))
    return LoadResult(table, counts, rejected, verification)


def load_global_facts_into(global_facts: DataFrame, registry: DataFrame, store_root: str,
                           load_time: dt.datetime = DEFAULT_LOAD_TIME) -> LoadResult:
    """Gate and load report-wide figures of registered sources; unknown sources are rejected
    before any write and never registered."""
    spark = global_facts.sparkSession
    checkpoint_root(spark)
    registry = current_registry(spark, store_root, registry)
    gate = checks.global_load_gate(global_facts)
    meta = registry.select("source_code").distinct().withColumn("registered", F.lit(True))
    decision = (gate.join(meta, "source_code", "left")
               .withColumn("registered", F.coalesce(F.col("registered"), F.lit(False)))
               .withColumn("loaded", F.col("passed") & F.col("registered"))
               .checkpoint(eager=True))
    reasons = F.concat_ws("; ",
                          F.when(F.col("n_duplicates") > 0, F.lit("repeated indicator codes")),
                          F.when(F.col("n_out_of_range") > 0, F.lit("values outside 0 to 100")),
                          F.when(~F.col("registered"), F.lit("source not registered")))
    rejected = _listed(decision, reasons, store_root, "global_facts")
    loaded = decision.filter("loaded").select("source_code")
    path = f"{store_root.rstrip('/')}/global_facts"
    batch = global_facts.join(loaded, "source_code", "left_semi")
    counts = store.replace_sources(load.stored_global_rows(batch, registry, load_time), path, GLOBAL_STORE, loaded)
    table = store.read_store(spark, path, GLOBAL_STORE)
    require_equal_counts(batch, table.join(loaded, "source_code", "left_semi"), ["source_code", "theme"])
    verification = metrics.verify_global_load(table.select(
        "source_code", "theme", F.col("value_pct").cast("double").alias("value_pct"),
        F.col("year_prev_pct").cast("double").alias("year_prev_pct")))
    return LoadResult(table, counts, rejected, verification)


def load_market_facts(spark: SparkSession, base_dir: str,
                      load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load all landed market facts into a fresh store and return the stored table.

    Stops before any write if the landed files lack a column, so that no gap replaces figures.
    """
    require_columns(spark, base_dir, "market_facts", REQUIRED_COLUMNS["market_facts"])
    result = load_market_facts_into(read_table(spark, base_dir, "market_facts"),
                                    read_table(spark, base_dir, "source_registry"),
                                    read_table(spark, base_dir, "source_updates"),
                                    work_dir(spark, "store"), load_time)
    return result.table


def load_global_facts(spark: SparkSession, base_dir: str,
                      load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load all report-wide figures of registered sources into a fresh store and return it.

    Stops before any write if the landed files lack a column.
    """
    require_columns(spark, base_dir, "global_facts", REQUIRED_COLUMNS["global_facts"])
    result = load_global_facts_into(read_table(spark, base_dir, "global_facts"),
                                    read_table(spark, base_dir, "source_registry"),
                                    work_dir(spark, "store"), load_time)
    return result.table


def build_global_indicators_from(global_facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Curated figures of passing sources with their change, and the failing sources.

    A source passes when its indicator codes are unique and every value is present and
    within 0 to 100.
    """
    stats = checks.global_key_stats(global_facts)
    per = stats.groupBy("source_code").agg(
        F.sum(F.col("n_rows") - 1).alias("n_duplicates"), F.sum("n_oor").alias("n_out_of_range"),
        F.sum("n_null").alias("n_null"))
    failing = per.filter((F.col("n_duplicates") > 0) | (F.col("n_out_of_range") > 0)
                         | (F.col("n_null") > 0)).select(
        "source_code",
        F.concat_ws("; ",
                    F.when(F.col("n_duplicates") > 0, F.lit("repeated indicator codes")),
                    F.when(F.col("n_out_of_range") > 0, F.lit("values outside 0 to 100")),
                    F.when(F.col("n_null") > 0, F.lit("missing values"))).alias("reasons"))
    rows = global_facts.join(failing.select("source_code"), "source_code", "left_anti")
    out = rows.select("source_code", "theme", "indicator_code", "indicator_label",
                      "respondent_type", clean_pct("value_pct").alias("value_pct"),
                      clean_pct("year_prev_pct").alias("year_prev_pct"), "notes",
                      metrics.change_pp().alias("change_pp"))
    return out, failing


def build_global_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report-wide figures of sources that pass the build checks, with their change."""
    rows, _ = build_global_indicators_from(read_table(spark, base_dir, "global_facts"))
    return rows


def write_global_indicators(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the global indicator table and return the failing sources with their reasons."""
    rows, failing = build_global_indicators_from(read_table(spark, base_dir, "global_facts"))
    rows.write.mode("overwrite").parquet(out_dir)
    return failing


def conform_to_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed facts in the stored column set, order and types."""
    return load.conform_to_store(read_table(spark, base_dir, "market_facts"))


def stamp_lineage(spark: SparkSession, base_dir: str,
                  load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Landed facts with their registry id and one load time."""
    out = load.stamp_lineage(read_table(spark, base_dir, "market_facts"),
                             read_table(spark, base_dir, "source_registry"), load_time)
    return out.select("source_code", "country_code", "indicator_code",
                      clean_pct("value_pct").alias("value_pct"), "source_id", "loaded_at")


def resolve_source_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry id of every source that landed facts, and whether it is known."""
    sources = (read_table(spark, base_dir, "market_facts").select("source_code")
               .union(read_table(spark, base_dir, "global_facts").select("source_code")))
    return load.resolve_source_ids(sources, read_table(spark, base_dir, "source_registry"))


def upsert_source_metadata(spark: SparkSession, base_dir: str,
                           load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The registry after upserting the latest update of every source."""
    return load.upsert_source_metadata(read_table(spark, base_dir, "source_registry"),
                                       read_table(spark, base_dir, "source_updates"), load_time)


def assign_surrogate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids after the registry's maximum for sources new to it, in code order."""
    return load.assign_surrogate_ids(read_table(spark, base_dir, "source_registry"),
                                     read_table(spark, base_dir, "source_updates"))


REPORT_EXPORT_COLUMNS = ["source_code", "check_nr", "status", "country", "indicator",
                         "value_pct", "global_avg_pct", "difference_pp"]


def export_report(report_df: DataFrame, issues_df: DataFrame, out_dir: str) -> None:
    """Write the report and issues as headed CSV folders, replacing earlier output; the
    issues folder is written even when there are no issues."""
    csv_io.write_csv(report_df, f"{out_dir.rstrip('/')}/report")
    csv_io.write_csv(issues_df, f"{out_dir.rstrip('/')}/issues")


def export_report_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the validation report and issues, and return the report as read back.

    The report is computed once, into a table that both exports are written from.
    """
    out_dir = out_dir or work_dir(spark, "validation-export")
    written = run_validation(spark, base_dir, work_dir(spark, "validation-report"))
    export_report(written, report.validation_issues(written), out_dir)
    back = csv_io.read_csv(spark, f"{out_dir.rstrip('/')}/report", written.schema)
    return back.select(*REPORT_EXPORT_COLUMNS)

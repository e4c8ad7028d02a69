"""Loading steps: conform to the stored types, stamp lineage, upsert source metadata,
assign surrogate ids, and gate, replace and verify per source.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import clean_pct, exact_decimal
from ..schemas import DEC, DOCUMENT_STORE, STORED_FACT_COLUMNS
from .ids import with_positions

REGISTRY_COLUMNS = ["id", "source_code", "source_name", "edition", "survey_year", "n_talent",
                    "n_employers", "n_markets", "publication_url", "notes", "loaded_at"]


def to_pct_decimal(c) -> Column:
    """A percentage as ``decimal(5,2)``, rounded half-up; NaN becomes NULL and a value that
    does not fit (1000 or more after rounding) stops the job."""
    d = F.round(exact_decimal(clean_pct(c)), 2)
    return (F.when(F.abs(d) >= 1000, F.raise_error(F.concat(
        F.lit("percentage does not fit decimal(5,2): "), d.cast("string"))))
        .otherwise(d).cast(DEC))


def conform_to_store(facts: DataFrame, columns: Sequence[str] = STORED_FACT_COLUMNS) -> DataFrame:
    """The stored column set, order and types; extra and generated columns are dropped."""
    out = []
    for c in columns:
        if c in ("value_pct", "global_avg_pct"):
            out.append(to_pct_decimal(c).alias(c))
        elif c == "page_number":
            out.append(F.col(c).cast("int").alias(c))
        elif c in ("source_id", "loaded_at"):
            out.append(F.col(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return facts.select(*out)


def resolve_source_ids(sources: DataFrame, registry: DataFrame) -> DataFrame:
    """``source_code, source_id, known`` for each distinct source code of ``sources``."""
    reg = registry.select("source_code", F.col("id").alias("source_id"))
    return (sources.select("source_code").distinct().join(reg, "source_code", "left")
            .select("source_code", F.col("source_id").cast("bigint"),
                    F.col("source_id").isNotNull().alias("known")))


def stamp_lineage(facts: DataFrame, registry: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Each fact with its source's registry id and one load time for the whole batch."""
    reg = registry.select("source_code", F.col("id").cast("bigint").alias("source_id"))
    return (facts.join(reg, "source_code", "left")
            .withColumn("loaded_at", F.lit(load_time).cast("timestamp")))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The update with the greatest ``submitted_at`` per source code."""
    cols = [c for c in updates.columns if c != "source_code"]
    best = updates.groupBy("source_code").agg(
        F.max(F.struct("submitted_at", *[c for c in cols if c != "submitted_at"])).alias("u"))
    return best.select("source_code", *[F.col(f"u.{c}").alias(c) for c in cols])


def max_id(registry: DataFrame) -> int:
    m = registry.agg(F.max("id")).first()[0]
    return int(m) if m is not None else 0


def assign_surrogate_ids(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Codes of ``updates`` new to ``registry``, ranked by code, get ids after the maximum."""
    new = (updates.select("source_code").distinct()
           .join(registry.select("source_code"), "source_code", "left_anti"))
    return with_positions(new, [F.col("source_code").asc()], "id",
                          start=max_id(registry) + 1).select("source_code", "id")


def upsert_source_metadata(registry: DataFrame, updates: DataFrame,
                           load_time: dt.datetime) -> DataFrame:
    """New codes are inserted with fresh ids; known codes change only notes and load time."""
    latest = latest_updates(updates)
    ts = F.lit(load_time).cast("timestamp")
    known = (registry.alias("r").join(latest.alias("u"), "source_code", "left")
             .select(*[F.col(f"r.{c}") for c in REGISTRY_COLUMNS if c not in ("notes", "loaded_at")],
                     F.when(F.col("u.submitted_at").isNotNull(), F.col("u.notes"))
                     .otherwise(F.col("r.notes")).alias("notes"),
                     F.when(F.col("u.submitted_at").isNotNull(), ts)
                     .otherwise(F.col("r.loaded_at")).alias("loaded_at")))
    ids = assign_surrogate_ids(registry, updates)
    new = (latest.join(ids, "source_code")
           .select("id", "source_code", "source_name", "edition", "survey_year", "n_talent",
                   "n_employers", "n_markets", "publication_url", "notes", ts.alias("loaded_at")))
    return known.select(*REGISTRY_COLUMNS).unionByName(new.select(*REGISTRY_COLUMNS))


def stored_market_rows(facts: DataFrame, registry: DataFrame, load_time: dt.datetime,
                       first_id: int) -> DataFrame:
    """Market facts in stored form: id, source_id, conformed columns, deviation, load time.

    Ids are ``first_id`` plus Spark's monotonically increasing id: unique, increasing within
    each partition, and above every id already stored.
    """
    stamped = stamp_lineage(facts, registry, load_time)
    rows = conform_to_store(stamped, ["source_id", "loaded_at"] + STORED_FACT_COLUMNS)
    deviation = (F.col("value_pct") - F.col("global_avg_pct")).cast(DEC)
    return rows.select(
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("id"), "source_id",
        "source_code", "country_name", "country_code", "indicator_code", "indicator_label",
        "respondent_type", "value_pct", "global_avg_pct", deviation.alias("deviation_pp"),
        "page_number", "extraction_note", "loaded_at")


def stored_global_rows(global_facts: DataFrame, registry: DataFrame,
                       load_time: dt.datetime) -> DataFrame:
    stamped = stamp_lineage(global_facts, registry, load_time)
    v, p = to_pct_decimal("value_pct"), to_pct_decimal("year_prev_pct")
    rows = stamped.select("source_id", "source_code", "theme", "indicator_code", "indicator_label",
                          "respondent_type", v.alias("value_pct"), p.alias("year_prev_pct"),
                          "notes", "loaded_at")
    change = (F.col("value_pct") - F.col("year_prev_pct")).cast(DEC)
    return rows.select("source_id", "source_code", "theme", "indicator_code", "indicator_label",
                       "respondent_type", "value_pct", "year_prev_pct", change.alias("change_pp"),
                       "notes", "loaded_at")


def stored_document_rows(facts: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Extracted facts in stored form: percentages as decimals, deviation, load time."""
    rows = facts.withColumns({c: to_pct_decimal(c) for c in ("value_pct", "global_avg_pct")})
    return rows.withColumns({"deviation_pp": (F.col("value_pct") - F.col("global_avg_pct")).cast(DEC),
                             "loaded_at": F.lit(load_time).cast("timestamp")}).select(*DOCUMENT_STORE.fieldNames())

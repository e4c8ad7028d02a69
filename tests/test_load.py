"""Loading: idempotent reloads, partition replacement, metadata upsert, CSV round trip."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from survey_indicators.operators import load
from survey_indicators.plans import loading
from survey_indicators.schemas import MARKET_FACTS, SOURCE_REGISTRY, SOURCE_UPDATES
from survey_indicators.sources import csv_io
from survey_indicators.sources.tables import read_table

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_market_load_twice_equals_once(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    args = [read_table(spark, base, t) for t in ("market_facts", "source_registry", "source_updates")]
    first = loading.load_market_facts_into(*args, scratch).table.drop("id").collect()
    second = loading.load_market_facts_into(*args, scratch).table.drop("id").collect()
    assert sorted(first, key=str) == sorted(second, key=str)


def test_upsert_changes_only_notes_and_time(spark):
    # Made-up registry and update rows.
    reg = spark.createDataFrame([(7, "A_2024", "Old", "2024", 2024, 1, 1, 1, "u", "n0", T0)],
                                SOURCE_REGISTRY)
    upd = spark.createDataFrame(
        [("A_2024", "New name", "2024", 2024, 9, 9, 9, "u2", "n1", T0),
         ("A_2024", "Newer", "2024", 2024, 9, 9, 9, "u3", "n2", T0 + dt.timedelta(days=1)),
         ("B_2025", "B", "2025", 2025, None, None, None, None, None, T0)], SOURCE_UPDATES)
    lt = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    out = {r.source_code: r for r in load.upsert_source_metadata(reg, upd, lt).collect()}
    a = out["A_2024"]
    assert (a.id, a.source_name, a.notes, a.n_talent) == (7, "Old", "n2", 1)
    assert out["B_2025"].id == 8


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up notes with commas, doubled quotes, arrows and a line break.
    rows = [("S", "Ørland, Øst", "AA", "x", 'say "yes"', "talent", 1.5, float("nan"), 3,
             "a,b ↓ c\nnext", T0), ("S", "B", "BB", "x", "l", "talent", None, 2.0, 4, "", T0),
            ("S", "C", "CC", "x", "l", "talent", None, 2.0, 4, " not in report ", T0)]
    df = spark.createDataFrame(rows, MARKET_FACTS)
    path = os.path.join(scratch, "csv")
    csv_io.write_csv(df.select(*reversed(df.columns)), path)
    back = {r.country_code: r for r in csv_io.read_csv(spark, path, MARKET_FACTS).collect()}
    a, b = back["AA"], back["BB"]
    assert (a.country_name, a.indicator_label, a.extraction_note) == (
        "Ørland, Øst", 'say "yes"', "a,b ↓ c\nnext")
    assert a.global_avg_pct is None and a.value_pct == 1.5
    assert a.landed_at.replace(tzinfo=None) == T0.replace(tzinfo=None)
    assert b.extraction_note is None
    assert back["CC"].extraction_note == " not in report "


def test_conform_rounds_half_up_and_rejects_overflow(spark):
    df = spark.createDataFrame([("S", "n", "AA", "x", "l", "talent", 12.345, 1.0, 1, "", T0)],
                               MARKET_FACTS)
    r = load.conform_to_store(df).first()
    assert str(r.value_pct) == "12.35"
    bad = df.withColumn("value_pct", F.lit(1000.0))
    try:
        load.conform_to_store(bad).collect()
        raise AssertionError("overflow passed")
    except Exception as e:
        assert "decimal(5,2)" in str(e) or "DECIMAL" in str(e).upper()


def test_rejected_sources_and_their_reasons_are_kept(spark, scratch):
    # Made-up sources: A is fine, B repeats a key, C has a gap without a reason, D no metadata, E a value out of range.
    def row(source, code="x", value=1.0, note=""):
        return (source, "Aland", "AA", code, "l", "talent", value, 2.0, 1, note, T0)

    facts = spark.createDataFrame([row("A_2024"), row("B_2024"), row("B_2024"), row("C_2024", value=None), row("D_2024"), row("E_2024", value=101.0)], MARKET_FACTS)
    registry = spark.createDataFrame([(i, f"{c}_2024", "n", "2024", 2024, 1, 1, 1, "u", "n", T0) for i, c in enumerate("ABCE")], SOURCE_REGISTRY)
    updates = spark.createDataFrame([], SOURCE_UPDATES)
    for load_time in (T0, T0 + dt.timedelta(days=1)):
        result = loading.load_market_facts_into(facts, registry, updates, scratch, load_time)
        assert {r.source_code: r.reasons for r in result.rejected.collect()} == {
            "B_2024": "repeated keys", "C_2024": "unexplained missing values", "D_2024": "no source metadata", "E_2024": "values outside 0 to 100"}
    assert [r.source_code for r in result.table.collect()] == ["A_2024"]
    history = loading.read_history(spark, f"{scratch}/load_history").orderBy("load_time").collect()
    assert [(r.source_code, r.removed_rows, r.written_rows) for r in history] == [("A_2024", 0, 1), ("A_2024", 1, 1)]


def test_lost_rows_stop_a_load(spark):
    expected = spark.createDataFrame([("A", "t"), ("A", None), ("A", None)], "source_code string, theme string")
    loading.require_equal_counts(expected, expected, ["source_code", "theme"])
    with pytest.raises(RuntimeError, match="theme=None"):
        loading.require_equal_counts(expected, expected.where("theme is not null"), ["source_code", "theme"])


def test_curated_figures_are_written_and_failing_sources_listed(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    failing = loading.write_global_indicators(spark, base, f"{scratch}/global")
    written = spark.read.parquet(f"{scratch}/global")
    assert sorted(map(str, written.collect())) == sorted(map(str, loading.build_global_indicators(spark, base).collect()))
    sources = {r.source_code for r in read_table(spark, base, "global_facts").select("source_code").distinct().collect()}
    kept, left_out = ({r.source_code for r in df.select("source_code").distinct().collect()} for df in (written, failing))
    assert kept | left_out == sources and not kept & left_out and all(r.reasons for r in failing.collect())

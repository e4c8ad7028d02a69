"""Data-quality checks on small made-up fact tables with odd rows."""

import datetime as dt

from survey_indicators.config import Config, ConsistencyRule
from survey_indicators.operators import checks, metrics, report
from survey_indicators.schemas import GLOBAL_FACTS, MARKET_FACTS

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def facts(spark, rows):
    full = [(s, c + "land", c, i, "label", "talent", v, b, 1, n, T0 + dt.timedelta(days=k))
            for k, (s, c, i, v, b, n) in enumerate(rows)]
    return spark.createDataFrame(full, MARKET_FACTS)


def test_range_bounds_are_inclusive_and_null_nan_pass(spark):
    df = facts(spark, [("S", "AA", "x", v, 50.0, "") for v in
                       [-0.01, 0.0, 100.0, 100.01, None, float("nan")]]
               + [("S", "BB", "x", 10.0, 120.0, ""), ("S", "CC", "x", 10.0, float("nan"), "")])
    out = checks.check_range(df, metrics.key_stats(df)).collect()
    values = sorted(r.bad_value for r in out if r.column_name == "value_pct")
    assert values == [-0.01, 100.01]
    bench = [r for r in out if r.column_name == "global_avg_pct"]
    assert [(r.source_code, r.n_bad) for r in bench] == [("S", 1)]


def test_outlier_threshold_is_strict(spark):
    df = facts(spark, [("S", "AA", "x", 75.0, 50.0, ""), ("S", "BB", "x", 24.0, 50.0, ""),
                       ("S", "CC", "x", None, 50.0, "")])
    out = checks.check_outliers(df, 25.0).collect()
    assert [(r.country_code, r.direction, r.deviation_pp) for r in out] == [("BB", "down", 26.0)]


def test_key_seen_three_times(spark):
    df = facts(spark, [("S", "AA", "x", 1.0, 5.0, "")] * 3 + [("S", "BB", "x", 1.0, 5.0, "")])
    dup = checks.check_duplicate_keys(metrics.key_stats(df)).collect()
    assert [(r.country_code, r.n_rows) for r in dup] == [("AA", 3)]
    g = spark.createDataFrame(
        [("S", "t", "g1", "l", "talent", float(v), None, None, T0 + dt.timedelta(days=v))
         for v in (3, 1, 2)], GLOBAL_FACTS)
    rows = checks.duplicate_rows(df, g).collect()
    market = [r for r in rows if r.table_name == "market_facts"]
    glob = sorted(r.value_pct for r in rows if r.table_name == "global_facts")
    assert len(market) == 3 and glob == [2.0, 3.0]


def test_consistency_tie_violates_and_missing_is_skipped(spark):
    df = facts(spark, [("S", "AA", "a", 40.0, 1.0, ""), ("S", "AA", "b", 40.0, 1.0, ""),
                       ("S", "BB", "a", 60.0, 1.0, ""), ("S", "BB", "b", 20.0, 1.0, ""),
                       ("S", "CC", "a", 10.0, 1.0, ""),
                       ("T", "AA", "a", 10.0, 1.0, "")])
    rules = [ConsistencyRule("a", ">", "b", "a above b")]
    out = {(r.source_code, r.kind, r.country_code) for r in
           checks.check_consistency(metrics.key_stats(df), rules).collect()}
    assert out == {("S", "violation", "AA"), ("T", "cannot_check", None)}


def test_null_budget_below_at_above(spark):
    rows = []
    for src, n in (("S1", 1), ("S2", 2), ("S3", 3)):
        rows += [(src, f"M{i}", "x", None, 1.0, "not in report") for i in range(n)]
    rows.append(("S3", "ZZ", "x", None, 1.0, "Not in report"))
    df = facts(spark, rows)
    out = {r.source_code: (r.status, r.explained, r.unexplained, r.unexplained_markets)
           for r in checks.check_null_budget(metrics.key_stats(df), ["x"], {"x": 2}).collect()}
    assert out["S1"][0] == "OK" and out["S2"][0] == "OK"
    assert out["S3"] == ("ERROR", 3, 1, ["ZZ"])


def test_classify_counts_sum_to_rows(spark):
    df = facts(spark, [("S", "AA", "x", 1.0, 1.0, ""), ("S", "AA", "y", None, 1.0, None),
                       ("S", "AA", "z", float("nan"), 1.0, "not in report - reason"),
                       ("S", "AA", "w", None, 1.0, " not in report")])
    states = sorted(r.state for r in metrics.classify_missing(df).collect())
    assert states == ["explained", "filled", "unexplained", "unexplained"]


def test_matrix_averages_repeats(spark):
    df = facts(spark, [("S", "AA", "x", 40.0, 1.0, ""), ("S", "AA", "x", 60.0, 1.0, ""),
                       ("S", "BB", "legacy_q", 5.0, 1.0, "")])
    out = {r.country_code: r.x for r in
           metrics.indicator_matrix(metrics.key_stats(df), ["x"]).collect()}
    assert out == {"AA": 50.0, "BB": None}


def test_global_change_rounds_exact_decimals(spark):
    g = spark.createDataFrame(
        [("S", "t", "g1", "l", "talent", 72.0, 76.0, None, T0),
         ("S", "t", "g2", "l", "talent", 72.0, None, None, T0),
         ("S", "t", "g3", "l", "talent", 2.675, 0.0, None, T0)], GLOBAL_FACTS)
    got = {r.indicator_code: r.change_pp for r in metrics.global_change(g).collect()}
    assert got == {"g1": -4.0, "g2": None, "g3": 2.68}


def test_report_difference_text(spark):
    df = spark.createDataFrame([("down", 26.5), ("up", 27.5)], "direction string, deviation_pp double")
    got = [r.t for r in df.select(report.difference_text(df.direction, df.deviation_pp)
                                  .alias("t")).collect()]
    assert got == ["↓26pp", "↑28pp"]


def test_structure_flags_missing_and_text_columns(spark):
    # A made-up landed table without page_number and with value_pct as text.
    df = spark.createDataFrame(
        [("S", "Aland", "AA", "x", "l", "talent", "12", 1.0, "")],
        "source_code string, country_name string, country_code string, indicator_code string, "
        "indicator_label string, respondent_type string, value_pct string, "
        "global_avg_pct double, extraction_note string")
    got = {(r.item, r.status) for r in checks.check_structure(spark, df.schema).collect()}
    assert got == {("page_number", "ERROR"), ("value_pct", "WARNING")}
    cfg = Config()
    rep = report.validate_market_facts(df, cfg).collect()
    assert {r.check_nr for r in rep} == {1} and all(r.source_code is None for r in rep)


def test_gate_raises_for_a_failing_source(spark):
    df = facts(spark, [("S1", "AA", "x", 10.0, 1.0, ""), ("S2", "AA", "x", 150.0, 1.0, "")])
    gate = checks.market_load_gate(metrics.key_stats(df))
    assert {r.source_code: r.passed for r in gate.collect()} == {"S1": True, "S2": False}
    checks.require_passed(gate.filter("source_code = 'S1'"))
    try:
        checks.require_passed(gate)
        raise AssertionError("failing source passed")
    except ValueError as e:
        assert "S2" in str(e)

"""Quantiles against exact ranks, word normalisation, configuration errors, and the report
summaries against the individual checks they combine."""

import math
import os

import pandas as pd
import pytest

from survey_indicators.operators import contract
from survey_indicators.plans import extraction, validation



@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_quantiles_lie_within_one_percent_of_rank(spark, base):
    mf = pd.read_parquet(os.path.join(base, "market_facts.parquet"))
    codes = set(pd.read_parquet(os.path.join(base, "indicator_rules.parquet")).code)
    got = {r.indicator_code: r for r in validation.approx_indicator_quantiles(spark, base).collect()}
    for code, g in mf[mf.indicator_code.isin(codes)].groupby("indicator_code"):
        vals = sorted(v for v in g.value_pct if not math.isnan(v) and 0 <= v <= 100)
        if not vals:
            assert code not in got
            continue
        n, r = len(vals), got[code]
        assert r.n == n
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            exact_rank = next(i for i in range(1, n + 1) if i >= p * n)
            exact = vals[exact_rank - 1]
            holding = [i for i in range(1, n + 1) if vals[i - 1] == exact]
            mine = [i for i in range(1, n + 1) if vals[i - 1] == q]
            assert mine, (code, p, q)
            assert min(abs(a - b) for a in mine for b in holding) <= 0.01 * n


def test_rule_config_errors(spark):
    # A made-up configuration with one of each problem.
    rules = spark.createDataFrame(
        [("a", 1, 50.0, ["(\\d+)%"]), ("a", 4, 120.0, []), ("b", None, None, ["no group", "(["])],
        "code string, band int, global_avg double, patterns array<string>")
    overrides = spark.createDataFrame([("zz",)], "indicator_code string")
    budgets = spark.createDataFrame([("a", -1)], "indicator_code string, allowed int")
    cons = spark.createDataFrame([("a", "=", "b")], "indicator_a string, op string, indicator_b string")
    got = {(r.table_name, r.item, r.problem)
           for r in contract.check_rule_config(spark, rules, overrides, budgets, cons).collect()}
    assert got == {("indicator_rules", "a", "duplicate_code"), ("indicator_rules", "a", "bad_band"),
                   ("indicator_rules", "a", "bad_benchmark"), ("indicator_rules", "a", "no_patterns"),
                   ("indicator_rules", "b", "bad_benchmark"),
                   ("indicator_rules", "no group", "bad_pattern"),
                   ("indicator_rules", "([", "bad_pattern"),
                   ("rule_overrides", "zz", "unknown_indicator"),
                   ("null_budgets", "a", "bad_budget"),
                   ("consistency_rules", "=", "bad_op")}
    with pytest.raises(ValueError):
        contract.require_valid_config(contract.check_rule_config(spark, rules, overrides,
                                                                 budgets, cons))


def _count(df, status):
    out = {}
    for r in df.collect():
        if r.status == status:
            out[r.source_code] = out.get(r.source_code, 0) + 1
    return out


def test_scorecard_and_summary_agree_with_checks(spark, base):
    card = {r.source_code: r for r in validation.source_quality_scorecard(spark, base).collect()}
    errors, warnings = {}, {}
    for job in (validation.check_missing_keys, validation.check_extra_keys,
                validation.check_null_budget, validation.check_range,
                validation.check_duplicate_keys, validation.check_consistency,
                validation.check_outliers):
        df = job(spark, base)
        for s, n in _count(df, "ERROR").items():
            errors[s] = errors.get(s, 0) + n
        for s, n in _count(df, "WARNING").items():
            warnings[s] = warnings.get(s, 0) + n
    outliers = _count(validation.check_outliers(spark, base), "WARNING")
    cov = {r.source_code: r for r in validation.coverage_total(spark, base).collect()}
    for s, r in card.items():
        assert (r.errors, r.warnings, r.outliers) == (errors.get(s, 0), warnings.get(s, 0),
                                                     outliers.get(s, 0))
        assert (r.expected_cells, r.filled_cells, r.explained, r.unexplained) == (
            cov[s].expected_cells, cov[s].filled_cells, cov[s].explained, cov[s].unexplained)
        assert r.ready == (r.errors == 0)
    summary = validation.validation_summary(spark, base).first()
    assert summary.errors == sum(errors.values())
    assert summary.warnings == sum(warnings.values())
    assert summary.outliers == sum(outliers.values())
    assert summary.filled_cells == sum(c.filled_cells for c in cov.values())
    issues = validation.validation_issues(spark, base).collect()
    assert len(issues) == summary.errors + summary.warnings


def test_schema_from_dictionary(spark, data_root):
    from survey_indicators.sources.tables import read_table
    d = read_table(spark, os.path.join(data_root, "sf0.01"), "column_dictionary")
    schema = contract.schema_from_dictionary(d, "market_facts")
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    assert types["country_code"] == "string" and types["value_pct"] == "decimal(5,2)"
    assert not schema["source_code"].nullable
    assert contract.spark_type("TIMESTAMPTZ").simpleString() == "timestamp"

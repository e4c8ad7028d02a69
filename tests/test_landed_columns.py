"""Loads and reports look at the columns that landed, not only at the declared ones."""

import os

import pytest

from survey_indicators.plans import loading, validation
from survey_indicators.sources.api import parses


@pytest.fixture(scope="module")
def without_page_number(spark, data_root, tmp_path_factory):
    base, own = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("landed"))
    for name in os.listdir(base):
        if name != "market_facts.parquet":
            os.symlink(os.path.join(base, name), os.path.join(own, name))
    spark.read.parquet(f"{base}/market_facts.parquet").drop("page_number").write.parquet(f"{own}/market_facts.parquet")
    return own


def test_report_holds_only_structure_findings(spark, without_page_number):
    found = validation.validate_market_facts(spark, without_page_number).collect()
    assert {r["status"] for r in found} >= {"ERROR"} and len(found) <= 2


def test_load_stops_before_writing(spark, without_page_number):
    with pytest.raises(ValueError, match="page_number"):
        loading.load_market_facts(spark, without_page_number)


def test_only_whole_json_values_parse(spark):
    # Made-up bodies: valid ones, then text after the value, two values, and a cut one.
    bodies = ['{"items":[1]}', "[1,2]", ' "a" ', "3", '{"items":[]} trailing', "[1,2]x", '{"a":1}{"a":2}', "1,2", '1],[2', '{"a":']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    assert [r.i for r in df.where(parses(df.b)).orderBy("i").collect()] == [0, 1, 2, 3]


@pytest.fixture(scope="module")
def with_text_values(spark, data_root, tmp_path_factory):
    base, own = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("texts"))
    for name in os.listdir(base):
        if name != "market_facts.parquet":
            os.symlink(os.path.join(base, name), os.path.join(own, name))
    facts = spark.read.parquet(f"{base}/market_facts.parquet")
    facts.withColumn("value_pct", facts.value_pct.cast("string")).write.parquet(f"{own}/market_facts.parquet")
    return base, own


def test_values_that_landed_as_text_are_a_warning_and_still_checked(spark, with_text_values):
    base, own = with_text_values
    usual, found = (sorted(map(str, validation.validate_market_facts(spark, d).where("check_nr != 1 or source_code is not null").collect()))
                    for d in with_text_values)
    assert found == usual and len(found) > 10
    structure = {(r.result, r.status) for r in validation.validate_market_facts(spark, own).where("source_code is null").collect()}
    assert structure == {("columns", "OK"), ("value_pct", "WARNING")}
    assert validation.validation_summary(spark, own).first().warnings == validation.validation_summary(spark, base).first().warnings + 1


def test_summary_counts_what_the_report_holds(spark, without_page_number):
    summary = validation.validation_summary(spark, without_page_number).first()
    assert (summary.errors, summary.warnings, summary.ready) == (1, 0, False) and summary.filled > 0

"""Incremental extraction across partial outputs and stopped runs; CSV export round trip."""

import os

from pyspark.sql import functions as F

from survey_indicators.config import load_config
from survey_indicators.operators import extract, report
from survey_indicators.plans import extraction, loading, validation
from survey_indicators.sources.tables import read_table

from .helpers import rows


def test_incremental_runs_equal_one_full_extraction(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    cfg = load_config(spark, base)
    words, pm = read_table(spark, base, "report_words"), read_table(spark, base, "page_map")
    out = os.path.join(scratch, "facts")
    docs = sorted(r.doc_id for r in pm.select("doc_id").distinct().collect())
    # A first run that saw only some documents.
    extraction.extract_new_documents(spark, words, pm.filter(F.col("doc_id") == docs[0]), cfg, out)
    # A run stopped part way: its folder holds files but no commit marker.
    partial = os.path.join(out, "run-000000000000001-stopped")
    extract.extract_market_indicators(words, pm.filter(F.col("doc_id") == docs[-1]),
                                      cfg.rules, cfg.overrides).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    added = extraction.extract_new_documents(spark, words, pm, cfg, out)
    assert added == len(docs) - 1
    assert extraction.extract_new_documents(spark, words, pm, cfg, out) == 0
    got = extraction.read_fact_output(spark, out).toPandas()
    want = extract.extract_market_indicators(words, pm, cfg.rules, cfg.overrides).toPandas()
    assert rows(got[sorted(got.columns)]) == rows(want[sorted(want.columns)])


def test_export_reads_back_unchanged(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    back = loading.export_report_csv(spark, base, os.path.join(scratch, "export"))
    facts = read_table(spark, base, "market_facts")
    rep = report.validate_market_facts(facts, load_config(spark, base, overrides=False))
    want = rep.select(*loading.REPORT_EXPORT_COLUMNS).toPandas()
    for c in ("country", "indicator", "difference_pp", "source_code"):
        want[c] = want[c].map(lambda v: None if v == "" else v)
    assert rows(back.toPandas()) == rows(want)
    assert os.path.isdir(os.path.join(scratch, "export", "issues"))


def test_run_extraction_and_validation_write_tables(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    cov = extraction.run_extraction(spark, base, os.path.join(scratch, "x"))
    facts = spark.read.parquet(os.path.join(scratch, "x", "facts"))
    assert facts.count() == sum(r.n_rows for r in cov.collect())
    rep = validation.run_validation(spark, base, os.path.join(scratch, "v"))
    issues = spark.read.parquet(os.path.join(scratch, "v", "issues"))
    assert issues.count() == rep.filter("status != 'OK'").count()

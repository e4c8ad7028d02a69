"""Report documents in the bucketed store: reloads, rejected documents, and loads that stop."""

import datetime as dt
import os

from survey_indicators.plans import documents
from survey_indicators.plans.extraction import FACT_SCHEMA
from survey_indicators.schemas import DOCUMENT_STORE
from survey_indicators.sources import document_store

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def facts(spark, rows):
    """Made-up facts from (document, market, value, note)."""
    return spark.createDataFrame([(d, 1, "Aland", m, "x", "l", "talent", v, 50.0, note) for d, m, v, note in rows], FACT_SCHEMA)


def stored(table):
    return sorted((r.doc_id, r.country_code, None if r.value_pct is None else float(r.value_pct)) for r in table.collect())


def test_a_load_replaces_only_documents_that_pass(spark, scratch):
    first = [(d, m, 10.0 + d, "") for d in range(40) for m in ("AA", "BB")]
    result = documents.load_documents_into(facts(spark, first), scratch, T0, buckets=7)
    assert len(stored(result.table)) == 80 and result.rejected.count() == 0
    again = documents.load_documents_into(facts(spark, first), scratch, T0)
    assert stored(again.table) == stored(result.table)
    # 1 and 2 are replaced, 2 by fewer rows; 3 to 5 fail and keep theirs; 50 is new.
    second = [(1, "AA", 1.005, ""), (1, "BB", None, "not in report"), (2, "AA", 2.0, ""), (3, "AA", 101.0, ""),
              (4, "AA", None, "Not in report"), (5, "AA", 5.0, ""), (5, "AA", 5.0, ""), (50, "CC", 0.0, "")]
    result = documents.load_documents_into(facts(spark, second), scratch, T0 + dt.timedelta(days=1))
    assert {r.doc_id: r.reasons for r in result.rejected.collect()} == {
        3: "values outside 0 to 100", 4: "unexplained missing values", 5: "repeated markets or indicators"}
    kept = [(d, m, v) for d, m, v, _ in first if d not in (1, 2)]
    assert stored(result.table) == sorted([*kept, (1, "AA", 1.01), (1, "BB", None), (2, "AA", 2.0), (50, "CC", 0.0)], key=lambda r: r[:2])
    assert {r.loaded_at.day for r in result.table.where("doc_id in (3, 4, 5)").collect()} == {1}


def test_a_run_that_did_not_commit_does_not_count(spark, scratch):
    documents.load_documents_into(facts(spark, [(1, "AA", 1.0, "")]), scratch, T0)
    documents.load_documents_into(facts(spark, [(1, "AA", 2.0, "")]), scratch, T0)
    runs = f"{scratch}/buckets-{document_store.BUCKETS}"
    os.rename(f"{runs}/{max(os.listdir(runs))}/_SUCCESS", f"{scratch}/was-success")
    assert stored(document_store.read_documents(spark, scratch, DOCUMENT_STORE)) == [(1, "AA", 1.0)]


def test_nothing_to_load(spark, scratch):
    result = documents.load_documents_into(facts(spark, []), scratch, T0)
    assert result.table.count() == 0 and result.rejected.count() == 0

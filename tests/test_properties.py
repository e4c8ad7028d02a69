"""Property tests: normalisation is idempotent, results ignore row order and partitioning,
and the three value states always sum to the row count."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from survey_indicators.functions.text import normalize_text
from survey_indicators.operators import checks, metrics
from survey_indicators.schemas import MARKET_FACTS

# Made-up texts and fact rows drawn by hypothesis.
SPACES = [" ", "\t", "\n", " ", " ", "\x1f", "　"]
pieces = st.one_of(st.sampled_from(SPACES + ["’", "‘", "–", "—", "pay/", "Benefits", "12%"]),
                   st.text(alphabet="abcXYZ./()%0123456789", min_size=1, max_size=6))
texts = st.lists(pieces, max_size=12).map("".join)
SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=8))
def test_normalize_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    once = df.select(normalize_text("t").alias("t"))
    twice = once.select(normalize_text("t").alias("t"))
    assert [r.t for r in once.collect()] == [r.t for r in twice.collect()]


T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
values = st.one_of(st.none(), st.just(float("nan")), st.floats(-10, 110, allow_nan=False))
notes = st.sampled_from([None, "", "not in report", " not in report", "Not in report", "n/a"])
fact_rows = st.lists(st.tuples(st.sampled_from(["S1", "S2"]), st.sampled_from(["AA", "BB"]),
                               st.sampled_from(["x", "y"]), values, values, notes),
                     min_size=1, max_size=30)


@SETTINGS
@given(fact_rows, st.integers(1, 5))
def test_gate_ignores_order_and_partitioning(spark, rows, parts):
    full = [(s, c, c, i, "l", "talent", v, b, 1, n, T0) for s, c, i, v, b, n in rows]
    df = spark.createDataFrame(full, MARKET_FACTS)
    shuffled = df.repartition(parts).orderBy(F.rand(7))
    a = sorted(checks.market_load_gate(metrics.key_stats(df)).collect())
    b = sorted(checks.market_load_gate(metrics.key_stats(shuffled)).collect())
    assert a == b
    states = metrics.classify_missing(shuffled).groupBy("state").count().collect()
    assert sum(r["count"] for r in states) == len(rows)


def test_extraction_ignores_partitioning_and_order(spark, data_root):
    import os

    from survey_indicators.config import load_config
    from survey_indicators.operators import extract
    from survey_indicators.sources.tables import read_table

    base = os.path.join(data_root, "odd")
    cfg = load_config(spark, base)
    words, pm = read_table(spark, base, "report_words"), read_table(spark, base, "page_map")
    a = extract.extract_market_indicators(words, pm, cfg.rules, cfg.overrides).collect()
    shuffled = words.repartition(7).orderBy(F.rand(3))
    b = extract.extract_market_indicators(shuffled, pm.repartition(3), cfg.rules,
                                          cfg.overrides).collect()
    assert sorted(a, key=str) == sorted(b, key=str)

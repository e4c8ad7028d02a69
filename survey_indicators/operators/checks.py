"""Data-quality checks on landed market facts and report-wide figures.

Each check returns its findings as a DataFrame with a status of OK, WARNING or ERROR.
Row-level checks are filters with no shuffle; key-level checks read ``key_stats``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ConsistencyRule
from ..functions.values import clean_pct, count_if, is_unexplained, out_of_range
from ..schemas import REQUIRED_FACT_COLUMNS
from .metrics import KEY, indicator_summary, key_stats, known, source_summary

NUMERIC_VALUE_COLUMNS = ["value_pct", "global_avg_pct"]


def check_structure(spark: SparkSession, schema: T.StructType,
                    required: Sequence[str] = REQUIRED_FACT_COLUMNS,
                    numeric: Sequence[str] = NUMERIC_VALUE_COLUMNS) -> DataFrame:
    """Missing required columns (ERROR) and value columns that are not numeric (WARNING).

    Works on the schema only, so it runs before any data is read.
    """
    present = {f.name: f.dataType for f in schema.fields}
    rows = [(c, "ERROR") for c in required if c not in present] or [("columns", "OK")]
    bad = [c for c in numeric if c in present
           and not isinstance(present[c], (T.FloatType, T.DoubleType, T.DecimalType))]
    rows += [(c, "WARNING") for c in bad] or [("types", "OK")]
    return spark.createDataFrame(rows, "item string, status string")


def structure_ok(spark: SparkSession, schema: T.StructType) -> bool:
    present = {f.name for f in schema.fields}
    return all(c in present for c in REQUIRED_FACT_COLUMNS)


def check_row_count(stats: DataFrame, rule_codes: Sequence[str], markets: Sequence[str],
                    per_source: DataFrame | None = None) -> DataFrame:
    per_source = per_source if per_source is not None else source_summary(stats, rule_codes,
                                                                           markets)
    return per_source.select(
        "source_code", F.col("n_rows").cast("bigint"),
        (F.col("n_markets") * F.lit(len(set(rule_codes)))).cast("bigint").alias("expected_rows"),
        F.lit("OK").alias("status"))


def check_range(facts: DataFrame, stats: DataFrame, lo: float = 0.0, hi: float = 100.0,
                per_source: DataFrame | None = None) -> DataFrame:
    """One ERROR per value outside ``[lo, hi]``, one counted ERROR per source for benchmarks."""
    values = facts.filter(out_of_range("value_pct", lo, hi)).select(
        "source_code", F.lit("value_pct").alias("column_name"), "country_code",
        "indicator_code", clean_pct("value_pct").alias("bad_value"),
        F.lit(1).cast("bigint").alias("n_bad"), F.lit("ERROR").alias("status"))
    per_source = (per_source if per_source is not None else
                  stats.groupBy("source_code").agg(F.sum("n_bench_oor").alias("n_bench_oor")))
    bench = (per_source.filter(F.col("n_bench_oor") > 0)
             .select("source_code", F.lit("global_avg_pct").alias("column_name"),
                     F.lit(None).cast("string").alias("country_code"),
                     F.lit(None).cast("string").alias("indicator_code"),
                     F.lit(None).cast("double").alias("bad_value"),
                     F.col("n_bench_oor").cast("bigint").alias("n_bad"),
                     F.lit("ERROR").alias("status")))
    return values.unionByName(bench)


def check_duplicate_keys(stats: DataFrame) -> DataFrame:
    return stats.filter(F.col("n_rows") > 1).select(
        *KEY, F.col("n_rows").cast("bigint"), F.lit("ERROR").alias("status"))


def check_unexplained_nulls(facts: DataFrame) -> DataFrame:
    return facts.filter(is_unexplained(F.col("value_pct"), F.col("extraction_note"))).select(
        "source_code", "country_code", "indicator_code", "extraction_note", "landed_at",
        F.lit("ERROR").alias("status"))


def check_missing_keys(stats: DataFrame, rule_codes: Sequence[str],
                       per_indicator: DataFrame | None = None) -> DataFrame:
    """Per source, rule indicators without any row (ERROR); one OK row if none is missing."""
    per_indicator = (per_indicator if per_indicator is not None
                     else indicator_summary(stats, rule_codes, ()))
    errors = per_indicator.filter(~F.col("present")).select(
        "source_code", "indicator_code", F.lit("ERROR").alias("status"))
    complete = (per_indicator.groupBy("source_code").agg(F.min("present").alias("all_present"))
                .filter(F.col("all_present"))
                .select("source_code", F.lit(None).cast("string").alias("indicator_code"),
                        F.lit("OK").alias("status")))
    return errors.unionByName(complete)


def check_extra_keys(stats: DataFrame, rule_codes: Sequence[str],
                     markets: Sequence[str]) -> DataFrame:
    """Markets outside the declared list and indicators no rule defines (WARNING)."""
    m = (stats.filter(~known("country_code", markets))
         .groupBy("source_code", F.col("country_code").alias("value"))
         .agg(F.sum("n_rows").alias("n_rows")).withColumn("kind", F.lit("market")))
    i = (stats.filter(~known("indicator_code", rule_codes))
         .groupBy("source_code", F.col("indicator_code").alias("value"))
         .agg(F.sum("n_rows").alias("n_rows")).withColumn("kind", F.lit("indicator")))
    return m.unionByName(i).select("source_code", "kind", "value",
                                   F.col("n_rows").cast("bigint"), F.lit("WARNING").alias("status"))


def check_null_budget(stats: DataFrame, rule_codes: Sequence[str], budgets: dict,
                      per_indicator: DataFrame | None = None) -> DataFrame:
    """Per source and rule indicator: unexplained NULLs fail; explained ones above budget warn."""
    per_indicator = (per_indicator if per_indicator is not None
                     else indicator_summary(stats, rule_codes, ()))
    pairs = [x for code, n in budgets.items() if code is not None
             for x in (F.lit(code), F.lit(n).cast("int"))]
    budget_map = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
    allowed = F.coalesce(F.element_at(budget_map, F.col("indicator_code")), F.lit(0))
    out = per_indicator.select("source_code", "indicator_code", "filled", "explained",
                               "unexplained", allowed.cast("int").alias("allowed"),
                               "unexplained_markets")
    status = (F.when(F.col("unexplained") > 0, F.lit("ERROR"))
              .when(F.col("explained") > F.col("allowed"), F.lit("WARNING"))
              .otherwise(F.lit("OK")))
    return out.select("source_code", "indicator_code", "filled", "explained", "unexplained",
                      "allowed", status.alias("status"), "unexplained_markets")


def check_consistency(stats: DataFrame, rules: Sequence[ConsistencyRule]) -> DataFrame:
    """Per source and rule (a, op, b): a must be strictly above (or below) b in each market.

    Ties violate. A rule whose indicators lack values in the whole source gives one
    'cannot_check' row; a rule without violations one 'ok' row. Unknown operators stop the job.
    """
    for r in rules:
        if r.op not in (">", "<"):
            raise ValueError(f"unknown consistency operator {r.op!r} in rule "
                             f"{r.indicator_a} {r.op} {r.indicator_b}")
    schema = ("source_code string, indicator_a string, op string, indicator_b string, "
              "kind string, country_code string, value_a double, value_b double, status string")
    if not rules:
        return stats.sparkSession.createDataFrame([], schema)
    # One row per market with its values by indicator, of which there are as many as the rules name.
    named = sorted({c for r in rules for c in (r.indicator_a, r.indicator_b) if c is not None})
    value = F.when(known("indicator_code", named) & F.col("value_mean").isNotNull(), F.struct("indicator_code", "value_mean"))
    markets = stats.groupBy("source_code", "country_code").agg(F.map_from_entries(F.collect_list(value)).alias("values"))
    checked = markets.select("source_code", "country_code", F.inline(F.array(*[
        F.struct(F.lit(i).alias("rule_id"), F.lit(r.indicator_a).cast("string").alias("indicator_a"), F.lit(r.op).alias("op"),
                 F.lit(r.indicator_b).cast("string").alias("indicator_b"), F.try_element_at("values", F.lit(r.indicator_a)).alias("value_a"),
                 F.try_element_at("values", F.lit(r.indicator_b)).alias("value_b")) for i, r in enumerate(rules)])))
    broken = F.when(F.col("op") == ">", F.col("value_a") <= F.col("value_b")).otherwise(F.col("value_a") >= F.col("value_b"))
    # A source breaks a rule in at most all its markets.
    per_rule = checked.groupBy("source_code", "rule_id", "indicator_a", "op", "indicator_b").agg(
        F.count("value_a").alias("n_a"), F.count("value_b").alias("n_b"),
        F.collect_list(F.when(broken, F.struct("country_code", "value_a", "value_b"))).alias("violations"))
    kind = (F.when((F.col("n_a") == 0) | (F.col("n_b") == 0), F.lit("cannot_check"))
            .when(F.size("violations") > 0, F.lit("violation")).otherwise(F.lit("ok")))
    out = per_rule.select("source_code", "indicator_a", "op", "indicator_b", kind.alias("kind"), F.inline_outer("violations"))
    return out.withColumn("status", F.when(F.col("kind") == "ok", F.lit("OK")).otherwise(F.lit("WARNING")))


def check_outliers(facts: DataFrame, threshold: float = 25.0, ordered: bool = True) -> DataFrame:
    """Rows whose value differs from the benchmark by strictly more than ``threshold``."""
    v, b = clean_pct("value_pct"), clean_pct("global_avg_pct")
    diff = F.abs(v - b)
    out = facts.filter(v.isNotNull() & b.isNotNull() & (diff > threshold)).select(
        "source_code", "country_code", "indicator_code", v.alias("value_pct"),
        b.alias("global_avg_pct"),
        F.when(v > b, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        diff.alias("deviation_pp"), F.lit("WARNING").alias("status"))
    if ordered:
        out = out.orderBy(F.col("deviation_pp").desc(), "source_code", "country_code",
                          "indicator_code")
    return out


def market_load_gate(stats: DataFrame) -> DataFrame:
    """Per source: may its market facts be loaded? No unexplained gaps, out-of-range values or
    repeated (market, indicator) keys."""
    agg = stats.groupBy("source_code").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_unexplained").alias("n_unexplained"),
        F.sum("n_value_oor").alias("n_out_of_range"),
        F.sum(F.when(F.col("n_rows") > 1, F.col("n_rows")).otherwise(F.lit(0)))
        .alias("n_duplicate_rows"))
    cols = ["n_rows", "n_unexplained", "n_out_of_range", "n_duplicate_rows"]
    return agg.select("source_code", *[F.col(c).cast("bigint").alias(c) for c in cols],
                      ((F.col("n_unexplained") == 0) & (F.col("n_out_of_range") == 0)
                       & (F.col("n_duplicate_rows") == 0)).alias("passed"))


def global_key_stats(global_facts: DataFrame) -> DataFrame:
    v = clean_pct("value_pct")
    return global_facts.groupBy("source_code", "indicator_code").agg(
        F.count(F.lit(1)).alias("n_rows"), count_if(out_of_range("value_pct")).alias("n_oor"),
        count_if(v.isNull()).alias("n_null"))


def global_load_gate(global_facts: DataFrame) -> DataFrame:
    """Per source: unique indicator codes and values within 0 to 100 (NULLs do not block)."""
    agg = global_key_stats(global_facts).groupBy("source_code").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(F.col("n_rows") - 1).alias("n_duplicates"),
        F.sum("n_oor").alias("n_out_of_range"), F.sum("n_null").alias("n_null"))
    cols = ["n_rows", "n_duplicates", "n_out_of_range", "n_null"]
    return agg.select("source_code", *[F.col(c).cast("bigint").alias(c) for c in cols],
                      ((F.col("n_duplicates") == 0) & (F.col("n_out_of_range") == 0))
                      .alias("passed"))


def document_load_gate(facts: DataFrame) -> DataFrame:
    """Per document: may its extracted facts be stored? No gap without a reason, no value outside
    0 to 100, and one fact per market and indicator; ``reasons`` says what failed."""
    per_key = facts.groupBy("doc_id", "country_code", "indicator_code").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(is_unexplained(F.col("value_pct"), F.col("extraction_note"))).alias("n_unexplained"),
        count_if(out_of_range("value_pct")).alias("n_out_of_range"))
    per = per_key.groupBy("doc_id").agg(
        F.sum("n").alias("n_rows"), F.sum("n_unexplained").alias("n_unexplained"),
        F.sum("n_out_of_range").alias("n_out_of_range"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).alias("n_duplicate_rows"))
    reasons = F.concat_ws("; ",
                          F.when(F.col("n_unexplained") > 0, F.lit("unexplained missing values")),
                          F.when(F.col("n_out_of_range") > 0, F.lit("values outside 0 to 100")),
                          F.when(F.col("n_duplicate_rows") > 0, F.lit("repeated markets or indicators")))
    return per.withColumn("reasons", reasons).withColumn("passed", F.col("reasons") == "")


def check_missing_markets(facts: DataFrame, markets: Sequence[str]) -> DataFrame:
    """Per source, declared markets without any row (ERROR); one OK row if none is missing."""
    declared = F.array(*[F.lit(m) for m in markets]).cast("array<string>")
    present = facts.groupBy("source_code").agg(
        F.collect_set(F.when(known("country_code", markets), F.col("country_code"))).alias("present"))
    missing = present.select("source_code", F.explode_outer(F.array_except(declared, "present")).alias("country_code"))
    return missing.withColumn("status", F.when(F.col("country_code").isNull(), F.lit("OK")).otherwise(F.lit("ERROR")))


def require_passed(gate: DataFrame, what: str = "load") -> None:
    """Raise before any write when a source of ``gate`` failed."""
    failed = gate.filter(~F.col("passed")).select("source_code").collect()
    if failed:
        names = ", ".join(r.source_code for r in failed)
        raise ValueError(f"{what} gate failed for: {names}")


def duplicate_rows(market_facts: DataFrame, global_facts: DataFrame,
                   stats: DataFrame | None = None) -> DataFrame:
    """The offending rows of repeated keys.

    Market facts: every row of a (source, market, indicator) key seen more than once, found by
    a semi join against the repeated keys (a skewed key is split by adaptive execution).
    Global figures: every row but the first of its (source, indicator) key by landed_at, then
    value (NULL first). Rows get a checkpointed row id so that exactly one first row per key
    is dropped, by an anti join on that id; no key is ever gathered into one task.
    """
    stats = stats if stats is not None else key_stats(market_facts)
    repeated = stats.filter(F.col("n_rows") > 1).select(*KEY)
    market = market_facts.join(repeated, KEY, "left_semi").select(
        F.lit("market_facts").alias("table_name"), "source_code",
        F.col("country_code").alias("key_a"), "indicator_code", "value_pct", "landed_at")
    g = (global_facts.select("source_code", "indicator_code", "value_pct", "landed_at")
         .withColumn("_rid", F.monotonically_increasing_id())
         .checkpoint(eager=True))
    first = (g.groupBy("source_code", "indicator_code")
             .agg(F.min(F.struct("landed_at", "value_pct", "_rid")).alias("m"))
             .select(F.col("m._rid").alias("_rid")))
    glob = g.join(first, "_rid", "left_anti").select(
        F.lit("global_facts").alias("table_name"), "source_code",
        F.lit(None).cast("string").alias("key_a"), "indicator_code", "value_pct", "landed_at")
    return market.unionByName(glob)


def benchmark_mismatch(facts: DataFrame, rule_benchmarks: dict) -> DataFrame:
    """Per source and rule indicator: the benchmarks stated in landed facts against the rule's.

    OK when exactly one distinct benchmark is stated and it equals the rule's; MISSING when
    none is stated; WARNING otherwise.
    """
    pairs = [x for code, avg in rule_benchmarks.items() if code is not None
             for x in (F.lit(code), F.lit(avg).cast("double"))]
    lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
    b = clean_pct("global_avg_pct")
    per = (facts.filter(known("indicator_code", list(rule_benchmarks)))
           .groupBy("source_code", "indicator_code")
           .agg(F.count_distinct(b).alias("n_benchmarks"), F.min(b).alias("min_benchmark"),
                F.max(b).alias("max_benchmark")))
    rule_avg = F.element_at(lookup, F.col("indicator_code"))
    status = (F.when((F.col("n_benchmarks") == 1) & (F.col("min_benchmark") == rule_avg), F.lit("OK"))
              .when(F.col("n_benchmarks") == 0, F.lit("MISSING")).otherwise(F.lit("WARNING")))
    return per.select("source_code", "indicator_code", rule_avg.alias("rule_global_avg"),
                      F.col("n_benchmarks").cast("bigint"), "min_benchmark", "max_benchmark",
                      status.alias("status"))

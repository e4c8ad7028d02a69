"""The validation report: six check families in one findings table, and its summaries.

Findings of every check are mapped onto one 11-column shape and unioned, so the whole report
is one lazy plan over the landed facts; the key-level checks share one aggregate of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import Config
from ..functions.values import count_if
from . import checks
from .metrics import coverage_total, indicator_summary, materialized_key_stats, source_summary

REPORT_COLUMNS = ["source_code", "check_nr", "check_name", "status", "result", "explanation",
                  "country", "indicator", "value_pct", "global_avg_pct", "difference_pp"]
# Arrows that mark an outlier above or below its benchmark in the report.
UP, DOWN = "↑", "↓"


def _finding(df: DataFrame, check_nr: int, check_name, result: Column,
             explanation: Column | None = None, country: Column | None = None,
             indicator: Column | None = None, value: Column | None = None,
             bench: Column | None = None, difference: Column | None = None,
             source: Column | None = None) -> DataFrame:
    def s(c):
        return c if c is not None else F.lit(None)
    name = check_name if isinstance(check_name, Column) else F.lit(check_name)
    return df.select(
        (source if source is not None else F.col("source_code")).cast("string").alias("source_code"),
        F.lit(check_nr).cast("int").alias("check_nr"), name.cast("string").alias("check_name"),
        F.col("status").cast("string").alias("status"), result.cast("string").alias("result"),
        s(explanation).cast("string").alias("explanation"),
        s(country).cast("string").alias("country"), s(indicator).cast("string").alias("indicator"),
        s(value).cast("double").alias("value_pct"), s(bench).cast("double").alias("global_avg_pct"),
        s(difference).cast("string").alias("difference_pp"))


def difference_text(direction: Column, deviation: Column) -> Column:
    """Arrow, half-even rounded deviation and ``pp``, e.g. ``↓51pp``."""
    arrow = F.when(direction == "up", F.lit(UP)).otherwise(F.lit(DOWN))
    return F.concat(arrow, F.bround(deviation, 0).cast("bigint").cast("string"), F.lit("pp"))


def structure_findings(spark: SparkSession, landed: StructType) -> DataFrame:
    st = checks.check_structure(spark, landed)
    return _finding(st, 1, "structure", F.col("item"),
                    F.when(F.col("status") == "ERROR", F.lit("required column missing"))
                    .when(F.col("status") == "WARNING", F.lit("value column is not numeric")),
                    source=F.lit(None).cast("string"))


def validate_market_facts(facts: DataFrame, cfg: Config, outlier_threshold: float = 25.0,
                          stats: DataFrame | None = None, landed: StructType | None = None) -> DataFrame:
    """One findings table over all sources; only structure findings when columns are missing.

    ``landed`` is the schema that the facts landed with, if ``facts`` were brought to another since.
    """
    spark, landed = facts.sparkSession, landed or facts.schema
    structure = structure_findings(spark, landed)
    if not checks.structure_ok(spark, landed):
        return structure
    stats = stats if stats is not None else materialized_key_stats(facts)
    codes, markets = cfg.rule_codes, cfg.known_markets
    # Two small summaries of the key counts feed most findings, so each is computed once.
    per_source = source_summary(stats, codes, markets)
    per_indicator = indicator_summary(stats, codes, markets, per_source)

    rc = checks.check_row_count(stats, codes, markets, per_source)
    row_count = _finding(rc, 1, "row count",
                         F.format_string("%d rows", F.col("n_rows")),
                         F.format_string("expected %d", F.col("expected_rows")))
    mk = checks.check_missing_keys(stats, codes, per_indicator)
    missing = _finding(mk, 2, "missing indicators",
                       F.when(F.col("indicator_code").isNull(), F.lit("all rule indicators present"))
                       .otherwise(F.lit("indicator absent")), indicator=F.col("indicator_code"))
    ek = checks.check_extra_keys(stats, codes, markets)
    extra = _finding(ek, 2, F.concat(F.lit("unexpected "), F.col("kind")),
                     F.format_string("%s: %d rows", F.col("value"), F.col("n_rows")),
                     country=F.when(F.col("kind") == "market", F.col("value")),
                     indicator=F.when(F.col("kind") == "indicator", F.col("value")))
    nb = checks.check_null_budget(stats, codes, cfg.budgets, per_indicator)
    budget = _finding(nb, 2, F.concat(F.lit("completeness "), F.col("indicator_code")),
                      F.format_string("%d filled, %d explained, %d unexplained",
                                      F.col("filled"), F.col("explained"), F.col("unexplained")),
                      F.when(F.col("unexplained") > 0,
                             F.concat(F.lit("unexplained in "),
                                      F.array_join(F.col("unexplained_markets"), ", ")))
                      .when(F.col("status") == "WARNING",
                            F.format_string("explained %d above budget %d", F.col("explained"),
                                            F.col("allowed"))),
                      indicator=F.col("indicator_code"))
    ct = coverage_total(stats, codes, markets, per_source).withColumn("status", F.lit("OK"))
    coverage = _finding(ct, 2, "coverage summary",
                        F.format_string("coverage %.1f%% (%d/%d)",
                                        F.coalesce(F.col("coverage_pct"), F.lit(0.0)),
                                        F.col("filled_cells"), F.col("expected_cells")),
                        F.format_string("explained %d, unexplained %d", F.col("explained"),
                                        F.col("unexplained")))
    cr = checks.check_range(facts, stats, per_source=per_source)
    rng = _finding(cr, 3, F.concat(F.lit("range "), F.col("column_name")),
                   F.format_string("%d value(s) outside 0 to 100", F.col("n_bad")),
                   country=F.col("country_code"), indicator=F.col("indicator_code"),
                   value=F.when(F.col("column_name") == "value_pct", F.col("bad_value")))
    dk = checks.check_duplicate_keys(stats)
    dup = _finding(dk, 4, "duplicates", F.format_string("key occurs %d times", F.col("n_rows")),
                   country=F.col("country_code"), indicator=F.col("indicator_code"))
    cc = checks.check_consistency(stats, cfg.consistency)
    sign = F.when(F.col("op") == ">", F.lit("<=")).otherwise(F.lit(">="))
    cons = _finding(cc, 5, F.concat(F.lit("consistency "), F.col("indicator_a"), F.lit(" "),
                                    F.col("op"), F.lit(" "), F.col("indicator_b")),
                    F.col("kind"),
                    F.when(F.col("kind") == "violation",
                           F.format_string("%s=%s %s %s=%s", F.col("indicator_a"),
                                           F.col("value_a"), sign, F.col("indicator_b"),
                                           F.col("value_b"))),
                    country=F.col("country_code"),
                    indicator=F.concat(F.col("indicator_a"), F.lit(" vs "), F.col("indicator_b")),
                    value=F.col("value_a"), bench=F.col("value_b"))
    co = checks.check_outliers(facts, outlier_threshold, ordered=False)
    diff = difference_text(F.col("direction"), F.col("deviation_pp"))
    outl = _finding(co, 6, "outliers", F.concat(F.col("country_code"), F.lit(": "), diff),
                    F.lit("check manually against the report"), country=F.col("country_code"),
                    indicator=F.col("indicator_code"), value=F.col("value_pct"),
                    bench=F.col("global_avg_pct"), difference=diff)
    clean = (per_source.select("source_code")
             .join(co.select("source_code").distinct(), "source_code", "left_anti")
             .withColumn("status", F.lit("OK")))
    no_outl = _finding(clean, 6, "outliers",
                       F.lit(f"no deviation above {outlier_threshold:g} points"))
    parts = [structure, row_count, missing, extra, budget, coverage, rng, dup, cons, outl, no_outl]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_issues(report: DataFrame) -> DataFrame:
    return report.filter(F.col("status") != "OK").drop("result")


def big(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def source_quality_scorecard(facts: DataFrame, cfg: Config, threshold: float = 25.0,
                             landed: StructType | None = None) -> DataFrame:
    """One row per source ranking report editions by extraction and data quality."""
    stats = materialized_key_stats(facts)
    report = validate_market_facts(facts, cfg, threshold, stats, landed)
    per_source = source_summary(stats, cfg.rule_codes, cfg.known_markets)
    outl = (checks.check_outliers(facts, threshold, ordered=False)
            .groupBy("source_code").agg(F.count(F.lit(1)).alias("outliers")))
    decision = (report.filter(F.col("source_code").isNotNull()).groupBy("source_code")
                .agg(count_if(F.col("status") == "ERROR").alias("errors"),
                     count_if(F.col("status") == "WARNING").alias("warnings")))
    out = per_source.join(outl, "source_code", "left").join(decision, "source_code", "left")
    expected = F.col("n_markets") * F.lit(len(set(cfg.rule_codes)))
    return out.select(
        "source_code", expected.cast("bigint").alias("expected_cells"),
        big("filled_cells").alias("filled_cells"),
        F.when(expected > 0, F.lit(100.0) * F.col("filled_cells") / expected).alias("coverage_pct"),
        big("filled").alias("filled"), big("explained").alias("explained"),
        big("unexplained").alias("unexplained"), big("duplicate_rows").alias("duplicate_rows"),
        big("outliers").alias("outliers"), big("errors").alias("errors"),
        big("warnings").alias("warnings"), (big("errors") == 0).alias("ready"))


def validation_summary(facts: DataFrame, cfg: Config, threshold: float = 25.0,
                       landed: StructType | None = None) -> DataFrame:
    """One row over all sources: coverage, gaps, duplicates, outliers, errors and readiness."""
    card = source_quality_scorecard(facts, cfg, threshold, landed)
    # Structure findings come from the schema alone and belong to no source.
    structure = [r.status for r in checks.check_structure(facts.sparkSession, landed or facts.schema).collect()]
    n_struct_errors, n_struct_warnings = structure.count("ERROR"), structure.count("WARNING")
    agg = card.agg(*[F.sum(c).alias(c) for c in
                     ["expected_cells", "filled_cells", "filled", "explained", "unexplained",
                      "duplicate_rows", "outliers", "errors", "warnings"]])
    out = agg
    errors = F.coalesce(F.col("errors"), F.lit(0)) + F.lit(n_struct_errors)
    warnings = F.coalesce(F.col("warnings"), F.lit(0)) + F.lit(n_struct_warnings)
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
         for c in ["expected_cells", "filled_cells"]]
    return out.select(
        *z,
        F.when(F.col("expected_cells") > 0,
               F.lit(100.0) * F.col("filled_cells") / F.col("expected_cells")).alias("coverage_pct"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["filled", "explained", "unexplained", "duplicate_rows", "outliers"]],
        errors.cast("bigint").alias("errors"), warnings.cast("bigint").alias("warnings"),
        (errors == 0).alias("ready"))

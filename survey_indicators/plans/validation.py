"""Jobs over landed market facts and report-wide figures: measures, checks and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import load_config
from ..functions.values import clean_pct
from ..operators import checks, contract, editions, extract, history, metrics, report, review
from ..operators.ids import with_positions
from ..session import checkpoint_root
from ..schemas import MARKET_FACTS
from ..sources.tables import read_table, table_path


def _facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_facts")


def landed_facts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, StructType]:
    """The landed facts in their declared types, and the schema that they landed with.

    A column of another type is cast, and text that is no number becomes NULL. A column that didn't
    land is NULL.
    """
    landed = spark.read.parquet(table_path(base_dir, "market_facts"))
    columns = [(F.col(f.name).try_cast(f.dataType) if f.name in landed.columns else F.lit(None).cast(f.dataType)).alias(f.name)
               for f in MARKET_FACTS]
    return landed.select(*columns), landed.schema


def _stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.key_stats(_facts(spark, base_dir))


def check_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside 0 to 100 one by one, and per source a count of benchmarks outside it."""
    facts = _facts(spark, base_dir)
    return checks.check_range(facts, metrics.key_stats(facts))


def check_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each (source, market, indicator) key landed more than once, with its row count."""
    return checks.check_duplicate_keys(_stats(spark, base_dir))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of repeated keys: all market rows of a repeated key, and all but the first
    global row."""
    checkpoint_root(spark)
    return checks.duplicate_rows(_facts(spark, base_dir),
                                 read_table(spark, base_dir, "global_facts"))


def check_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and consistency rule: violating markets, or one ok / cannot_check row."""
    cfg = load_config(spark, base_dir, rules=False, overrides=False, budgets=False, markets=False)
    return checks.check_consistency(_stats(spark, base_dir), cfg.consistency)


def check_outliers(spark: SparkSession, base_dir: str, threshold: float = 25.0) -> DataFrame:
    """Landed facts further than ``threshold`` points from their benchmark, largest first."""
    return checks.check_outliers(_facts(spark, base_dir), threshold)


def market_load_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: unexplained gaps, out-of-range values, repeated keys, and whether it may load."""
    return checks.market_load_gate(_stats(spark, base_dir))


def global_load_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: repeated indicator codes, out-of-range and missing values, and whether it
    may load."""
    return checks.global_load_gate(read_table(spark, base_dir, "global_facts"))


def check_store_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    # Stored tables are read with their own schemas, so a missing column shows as missing.
    """Violations of the column dictionary's rules in the stored tables, per column and rule."""
    tables = {name: spark.read.parquet(table_path(base_dir, name))
              for name in ("source_registry", "market_facts", "global_facts")}
    return contract.check_store_contract(read_table(spark, base_dir, "column_dictionary"), tables)


def check_rule_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of the extraction and check configuration, or one OK row per table."""
    return contract.check_rule_config(
        spark, read_table(spark, base_dir, "indicator_rules"),
        read_table(spark, base_dir, "rule_overrides"), read_table(spark, base_dir, "null_budgets"),
        read_table(spark, base_dir, "consistency_rules"))


def coverage_by_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and rule indicator: value states and declared markets filled, with a status."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False)
    return metrics.coverage_by_indicator(_stats(spark, base_dir), cfg.rule_codes, cfg.known_markets)


def coverage_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: coverage of the declared market by rule indicator grid, and gap counts."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False)
    return metrics.coverage_total(_stats(spark, base_dir), cfg.rule_codes, cfg.known_markets)


def attach_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule label, respondent type and benchmark per fact, from the fixed rule table."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False,
                      markets=False)
    items = [F.struct(F.lit(r.code).alias("k"), F.struct(
        F.lit(r.label).cast("string").alias("rule_label"),
        F.lit(r.respondent_type).cast("string").alias("rule_respondent_type"),
        F.lit(r.global_avg).cast("double").alias("rule_global_avg"))) for r in cfg.rules]
    lookup = F.map_from_entries(F.array(*items)) if items else F.create_map()
    found = F.element_at(lookup, F.col("indicator_code"))
    facts = _facts(spark, base_dir)
    return facts.select("source_code", "country_code", "indicator_code", "landed_at",
                        found["rule_label"].alias("rule_label"),
                        found["rule_respondent_type"].alias("rule_respondent_type"),
                        found["rule_global_avg"].alias("rule_global_avg"),
                        found.isNotNull().alias("known"))


def apply_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed facts with overridden values blanked and the override's note recorded."""
    cfg = load_config(spark, base_dir, rules=False, budgets=False, consistency=False,
                      markets=False)
    out = extract.apply_overrides(_facts(spark, base_dir), cfg.overrides)
    return out.select("source_code", "country_code", "indicator_code", "landed_at", "value_pct",
                      "extraction_note")


def classify_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed fact as filled, explained missing or unexplained missing."""
    return metrics.classify_missing(_facts(spark, base_dir))


def market_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed fact's signed deviation from its benchmark in points."""
    return metrics.market_deviation(_facts(spark, base_dir))


def global_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each report-wide figure's change against the previous edition, half-up to 2 places."""
    return metrics.global_change(read_table(spark, base_dir, "global_facts"))


def latest_fact_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest landed row per (source, market, indicator)."""
    return metrics.latest_fact_snapshot(_facts(spark, base_dir))


def edition_change_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each market's value against the previous edition of the same report series."""
    return metrics.edition_change_by_market(_stats(spark, base_dir))


def dataset_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: distinct markets, distinct indicators and rows."""
    return metrics.dataset_shape(_stats(spark, base_dir))


def indicator_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, a market by rule-indicator matrix of mean values."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False,
                      markets=False)
    return metrics.indicator_matrix(_stats(spark, base_dir), [r.code for r in cfg.rules])


def top_market_deviations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and rule indicator, the three markets furthest from the benchmark."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False,
                      markets=False)
    return metrics.top_market_deviations(_stats(spark, base_dir), cfg.rule_codes)


def approx_indicator_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of each rule indicator's in-range values over all sources."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False,
                      markets=False)
    return metrics.approx_indicator_quantiles(_facts(spark, base_dir), cfg.rule_codes)


def verify_market_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: rows, markets, indicators and value states, flagging unexplained gaps."""
    return metrics.verify_market_load(_stats(spark, base_dir))


def verify_global_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and theme, plus a total row: figures, previous values and changes."""
    return metrics.verify_global_load(read_table(spark, base_dir, "global_facts"))


def ordered_fact_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed facts in publication order with a dense 1-based position."""
    facts = _facts(spark, base_dir).select(
        "source_code", "country_name", "indicator_code", "landed_at",
        clean_pct("value_pct").alias("value_pct"), "extraction_note")
    order = [F.col("source_code").asc(), F.col("country_name").asc(),
             F.col("indicator_code").asc(), F.col("landed_at").asc_nulls_first(),
             F.col("value_pct").asc_nulls_first(), F.col("extraction_note").asc_nulls_first()]
    out = with_positions(facts, order, "position")
    return out.select("position", "source_code", "country_name", "indicator_code", "landed_at",
                      "value_pct", "extraction_note")


def full_config(spark: SparkSession, base_dir: str):
    return load_config(spark, base_dir, overrides=False)


def validate_market_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The findings report of all six check families, over all sources."""
    facts, landed = landed_facts(spark, base_dir)
    return report.validate_market_facts(facts, full_config(spark, base_dir), landed=landed)


def validation_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warnings and errors of the findings report."""
    return report.validation_issues(validate_market_facts(spark, base_dir))


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row over all sources: coverage, gaps, duplicates, outliers, errors, readiness."""
    facts, landed = landed_facts(spark, base_dir)
    return report.validation_summary(facts, full_config(spark, base_dir), landed=landed)


def source_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One quality row per source, to rank report editions."""
    facts, landed = landed_facts(spark, base_dir)
    return report.source_quality_scorecard(facts, full_config(spark, base_dir), landed=landed)


def check_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    # The landed table's own schema is what the check inspects.
    """Missing required columns and non-numeric value columns of the landed fact table."""
    landed = spark.read.parquet(table_path(base_dir, "market_facts"))
    return checks.check_structure(spark, landed.schema)


def check_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, its rows next to declared markets present times rule indicators."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False)
    return checks.check_row_count(_stats(spark, base_dir), cfg.rule_codes, cfg.known_markets)


def check_null_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and rule indicator: gaps against the indicator's budget of explained gaps."""
    cfg = load_config(spark, base_dir, overrides=False, consistency=False, markets=False)
    return checks.check_null_budget(_stats(spark, base_dir), cfg.rule_codes, cfg.budgets)


def check_missing_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, rule indicators without any row, or one OK row."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False,
                      markets=False)
    return checks.check_missing_keys(_stats(spark, base_dir), cfg.rule_codes)


def check_missing_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, declared markets without any row, or one OK row."""
    cfg = load_config(spark, base_dir, rules=False, overrides=False, budgets=False, consistency=False)
    return checks.check_missing_markets(_facts(spark, base_dir), cfg.known_markets)


def benchmark_trend_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each indicator's stated benchmark per edition of a report series, against the edition before."""
    return editions.benchmark_trend(_facts(spark, base_dir))


def restated_previous_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quoted figures of the previous edition against what that edition and earlier ones published."""
    return editions.restated_previous(read_table(spark, base_dir, "global_facts"))


def check_extra_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, undeclared markets and indicators no rule defines."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False)
    return checks.check_extra_keys(_stats(spark, base_dir), cfg.rule_codes, cfg.known_markets)


def check_unexplained_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed facts missing a value without a recorded reason."""
    return checks.check_unexplained_nulls(_facts(spark, base_dir))


def benchmark_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and rule indicator, stated benchmarks against the configured one."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False,
                      markets=False)
    return checks.benchmark_mismatch(_facts(spark, base_dir),
                                     {r.code: r.global_avg for r in cfg.rules})


def talent_employer_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and market, talent and employer values of the same question and their gap."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False,
                      markets=False)
    return metrics.talent_employer_gap(_stats(spark, base_dir), cfg.rule_codes)


def market_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and rule indicator, each market's rank and percentile by mean value."""
    cfg = load_config(spark, base_dir, overrides=False, budgets=False, consistency=False,
                      markets=False)
    return metrics.market_rank(_stats(spark, base_dir), cfg.rule_codes)


def compare_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the reports of a year say about the same market and indicator, and which stand apart."""
    stats = metrics.materialized_key_stats(_facts(spark, base_dir))
    return metrics.compare_sources(stats, checks.market_load_gate(stats))


def fact_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each market figure through its landings: its values and when each was the latest."""
    return history.value_history(_facts(spark, base_dir))


def audit_quoted_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the notes of each report-wide figure quote it."""
    return review.quoted_figures(read_table(spark, base_dir, "global_facts"))


def run_validation(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the findings report and its issues as tables under ``out_dir`` (``report`` and
    ``issues``), replacing earlier output; the issues table is written even when empty. When
    required columns are missing the report holds only the structure findings. Returns the
    report as written."""
    rep = validate_market_facts(spark, base_dir)
    rep.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/report")
    written = spark.read.parquet(f"{out_dir.rstrip('/')}/report")
    report.validation_issues(written).write.mode("overwrite").parquet(
        f"{out_dir.rstrip('/')}/issues")
    return written

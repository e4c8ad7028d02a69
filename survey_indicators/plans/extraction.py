"""Extraction jobs: report words and fixed rules to market indicator facts, and their audits."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import NOT_IN_REPORT, load_config
from ..functions.values import count_if
from ..operators import contract, extract, layout, market_names, review
from ..session import work_dir
from ..sources.store import committed_runs
from ..sources.tables import read_table, table_path
from .validation import check_rule_config

FACT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("page_number", T.IntegerType()),
    T.StructField("country_name", T.StringType()), T.StructField("country_code", T.StringType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("indicator_label", T.StringType()),
    T.StructField("respondent_type", T.StringType()), T.StructField("value_pct", T.DoubleType()),
    T.StructField("global_avg_pct", T.DoubleType()),
    T.StructField("extraction_note", T.StringType())])


def _words(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_words")


def _page_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_map")


def _rules_config(spark: SparkSession, base_dir: str, overrides: bool = True):
    return load_config(spark, base_dir, overrides=overrides, budgets=False, consistency=False,
                       markets=False)


def assign_word_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """The layout column of every distinct word."""
    return layout.assign_band(_words(spark, base_dir))


def normalize_word_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct word's text normalised as report text is before matching."""
    return layout.normalize_words(_words(spark, base_dir))


def select_mapped_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct words of mapped pages, tagged with their market."""
    return layout.select_mapped_pages(_words(spark, base_dir), _page_map(spark, base_dir))


def band_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reading-order text of each layout column of each page with words."""
    return layout.band_texts(_words(spark, base_dir))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reading-order text of each page with words."""
    return layout.page_texts(_words(spark, base_dir))


def unmapped_and_empty_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages with words but no market, and mapped pages without words."""
    return layout.unmapped_and_empty_pages(_words(spark, base_dir), _page_map(spark, base_dir))


def indicator_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page map row with every rule and the rule's band."""
    cfg = _rules_config(spark, base_dir, overrides=False)
    return extract.indicator_grid(_page_map(spark, base_dir), cfg.rules)


def _pairs(spark: SparkSession, base_dir: str, fallback: bool) -> DataFrame:
    cfg = _rules_config(spark, base_dir, overrides=False)
    paged = extract.mapped_page_texts(_words(spark, base_dir), _page_map(spark, base_dir))
    return extract.extract_rules(paged, cfg.rules, fallback=fallback)


def extract_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rule's value from its own column (or the page without one), no fallback."""
    return _pairs(spark, base_dir, fallback=False).select(
        "doc_id", "page_number", "indicator_code", "value_pct", "pattern_index")


def extract_with_page_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rule's value from its column, else from the page, with the scope used."""
    return _pairs(spark, base_dir, fallback=True).select(
        "doc_id", "page_number", "indicator_code", "value_pct", "scope")


def pattern_hit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each (rule, winning pattern, scope) produced a value, before overrides."""
    pairs = _pairs(spark, base_dir, fallback=True)
    return (pairs.groupBy("indicator_code", "pattern_index", "scope")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_pages")))


def extract_market_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table: one value per page map row and rule, overrides applied."""
    cfg = _rules_config(spark, base_dir)
    return extract.extract_market_indicators(_words(spark, base_dir), _page_map(spark, base_dir),
                                             cfg.rules, cfg.overrides)


def coverage_of_extraction(facts: DataFrame, rule_codes, prefix: str = NOT_IN_REPORT) -> DataFrame:
    """Per rule code: rows, filled, explained and unexplained, missing, and a status."""
    v, note = F.col("value_pct"), F.col("extraction_note")
    explained = v.isNull() & F.coalesce(note.startswith(prefix), F.lit(False))
    per = facts.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("filled"),
        count_if(explained).alias("explained"),
        count_if(v.isNull() & ~explained).alias("unexplained"))
    codes = facts.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in rule_codes]).cast("array<string>"))
        .alias("indicator_code"))
    out = codes.join(per, "indicator_code", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
         for c in ["n_rows", "filled", "explained", "unexplained"]}
    missing = z["n_rows"] - z["filled"]
    return out.select("indicator_code", *[z[c].alias(c) for c in z],
                      missing.alias("missing"),
                      F.when(missing == 0, F.lit("complete"))
                      .when((z["filled"] == 0) & (z["n_rows"] > 0), F.lit("empty"))
                      .otherwise(F.lit("partial")).alias("status"))


def extraction_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule code: extracted rows filled, explained and unexplained, with a status."""
    cfg = _rules_config(spark, base_dir)
    return coverage_of_extraction(extract_market_indicators(spark, base_dir), cfg.rule_codes)


def document_extraction_scorecard(spark: SparkSession, base_dir: str,
                                  threshold: float = 25.0) -> DataFrame:
    """Per report document: pages, wordless pages, fact rows, filled, explained, outliers.

    Page counts come from the fact rows themselves (each page has one row per rule), so the
    words are read and shuffled once; without any rule they come from the page texts.
    """
    cfg = _rules_config(spark, base_dir)
    words, pm = _words(spark, base_dir), _page_map(spark, base_dir)
    v, b, note = F.col("value_pct"), F.col("global_avg_pct"), F.col("extraction_note")
    if not cfg.rules:
        paged = extract.mapped_page_texts(words, pm)
        agg = paged.groupBy("doc_id").agg(
            F.count(F.lit(1)).alias("n_pages"),
            count_if(~F.col("has_words")).alias("n_wordless_pages"),
            F.lit(0).alias("n_rows"), F.lit(0).alias("filled"), F.lit(0).alias("explained"),
            F.lit(0).alias("outliers"))
    else:
        facts = extract.extract_market_indicators(words, pm, cfg.rules, cfg.overrides,
                                                  with_audit=True)
        agg = facts.groupBy("doc_id").agg(
            F.count_distinct("page_number").alias("n_pages"),
            F.count_distinct(F.when(~F.col("has_words"), F.col("page_number")))
            .alias("n_wordless_pages"),
            F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("filled"),
            count_if(v.isNull() & F.coalesce(note.startswith(NOT_IN_REPORT), F.lit(False)))
            .alias("explained"),
            count_if(F.coalesce(F.abs(v - b) > threshold, F.lit(False))).alias("outliers"))
    cols = ["n_pages", "n_wordless_pages", "n_rows", "filled", "explained", "outliers"]
    z = {c: F.col(c).cast("bigint") for c in cols}
    return agg.select("doc_id", *[z[c].alias(c) for c in cols],
                      F.when(z["n_rows"] > 0, F.lit(100.0) * z["filled"] / z["n_rows"])
                      .alias("coverage_pct"))


def disputed_extractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extracted values on which a rule's own patterns disagree."""
    paged = extract.mapped_page_texts(_words(spark, base_dir), _page_map(spark, base_dir))
    return review.disputed_extractions(paged, _rules_config(spark, base_dir, overrides=False).rules)


def unmatched_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wordings with a percentage, on pages of a market, that no rule reads."""
    words = _words(spark, base_dir).join(_page_map(spark, base_dir), layout.PAGE_KEY, "left_semi")
    return review.unmatched_statements(layout.band_texts(words), _rules_config(spark, base_dir, overrides=False).rules)


def build_page_map(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find each page's market by the names it mentions, and compare it with the given page map.

    Writes the comparison, which is returned, as ``found_pages`` below ``out_dir``, and the pages with
    one market as ``page_map.parquet``, in the form that the extraction reads.
    """
    out_dir = (out_dir or work_dir(spark, "page-map")).rstrip("/")
    given = _page_map(spark, base_dir)
    found = market_names.page_markets(layout.band_texts(_words(spark, base_dir)), given)
    found.write.mode("overwrite").parquet(f"{out_dir}/found_pages")
    written = spark.read.schema(found.schema).parquet(f"{out_dir}/found_pages")
    market_names.as_page_map(written, given).write.mode("overwrite").parquet(table_path(out_dir, "page_map"))
    return written


# Incremental extraction -------------------------------------------------------------------

def read_fact_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact rows of every committed run of ``out_dir``."""
    runs = committed_runs(spark, out_dir)
    if not runs:
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).parquet(*runs)


def extract_new_documents(spark: SparkSession, words: DataFrame, page_map: DataFrame, cfg,
                          out_dir: str) -> int:
    """Extract the documents of ``page_map`` that no committed run of ``out_dir`` holds yet.

    Each run writes a new ``run-*`` folder; Spark's committer adds ``_SUCCESS`` only when the
    whole write succeeded, and only such folders count as written. A run stopped part way
    leaves an uncommitted folder that is ignored, so its documents are simply extracted again
    by the next run: no row is lost or doubled. ``cfg`` must be free of errors. Returns the number of
    new documents.
    """
    done = read_fact_output(spark, out_dir).select("doc_id").distinct()
    todo = page_map.join(done, "doc_id", "left_anti")
    new = todo.agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).first()
    if not new.n:
        return 0
    # New documents mostly have ids above the old ones, so the scan can skip the words of those.
    words = words.where(F.col("doc_id").between(new["first"], new["last"]))
    facts = extract.extract_market_indicators(words, todo, cfg.rules, cfg.overrides)
    run = f"{out_dir.rstrip('/')}/run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    facts.write.mode("errorifexists").parquet(run)
    return new.n


def incremental_extract_new_documents(spark: SparkSession, base_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Run the incremental extraction into ``out_dir`` (a fresh folder by default) until no
    document is left, and return the fact output it holds."""
    out_dir = out_dir or work_dir(spark, "extracted-facts")
    contract.require_valid_config(check_rule_config(spark, base_dir))
    cfg = _rules_config(spark, base_dir)
    words, pm = _words(spark, base_dir), _page_map(spark, base_dir)
    extract_new_documents(spark, words, pm, cfg, out_dir)
    extract_new_documents(spark, words, pm, cfg, out_dir)
    return read_fact_output(spark, out_dir)


def run_extraction(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Check the configuration, then write the fact table and its per-rule coverage summary
    under ``out_dir`` (``facts`` and ``coverage``), replacing earlier output. Returns the
    coverage summary as written."""
    contract.require_valid_config(check_rule_config(spark, base_dir))
    cfg = _rules_config(spark, base_dir)
    facts = extract.extract_market_indicators(_words(spark, base_dir), _page_map(spark, base_dir),
                                              cfg.rules, cfg.overrides)
    facts.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/facts")
    written = spark.read.schema(FACT_SCHEMA).parquet(f"{out_dir.rstrip('/')}/facts")
    coverage_of_extraction(written, cfg.rule_codes).write.mode("overwrite").parquet(
        f"{out_dir.rstrip('/')}/coverage")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/coverage")

"""Per-row measures and per-key aggregates of landed market facts and report-wide figures.

Most market checks and metrics depend only on per-(source, market, indicator) counts and
means. ``key_stats`` computes them in one partially aggregated shuffle of the facts; the
derived tables are then small aggregates of that result, and Spark reuses the one exchange
when several of them feed the same plan. A hot key costs nothing extra: its rows are folded
map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import (clean_pct, count_if, exact_decimal, is_explained,
                                is_unexplained, out_of_range, round_half_up, value_state)
from ..session import checkpoint_root

KEY = ["source_code", "country_code", "indicator_code"]


def known(col: str, values: Sequence[str]) -> Column:
    """Membership in a fixed list, as an ``InSet`` predicate; NULL counts as not a member."""
    return F.coalesce(F.col(col).isin(list(values)), F.lit(False))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def with_codes(df: DataFrame, codes: Sequence[str], name: str = "indicator_code") -> DataFrame:
    """Each row of ``df`` once per code of a fixed list (a grid against configuration)."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(c) for c in codes]).cast("array<string>")))


def key_stats(facts: DataFrame) -> DataFrame:
    """Counts and means per (source_code, country_code, indicator_code), repeats included.

    NaN counts as NULL. ``n_value_oor`` counts values outside 0 to 100 and ``n_bench_oor``
    benchmarks outside it; ``value_mean`` and ``bench_mean`` average the non-NULL ones.
    """
    v, b = clean_pct("value_pct"), clean_pct("global_avg_pct")
    note = F.col("extraction_note")
    return facts.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_filled"),
        count_if(is_explained(F.col("value_pct"), note)).alias("n_explained"),
        count_if(is_unexplained(F.col("value_pct"), note)).alias("n_unexplained"),
        count_if(out_of_range("value_pct")).alias("n_value_oor"),
        count_if(out_of_range("global_avg_pct")).alias("n_bench_oor"),
        F.avg(v).alias("value_mean"),
        F.avg(b).alias("bench_mean"))


def materialized_key_stats(facts: DataFrame) -> DataFrame:
    """``key_stats`` written once to the shared checkpoint folder.

    A report derives a dozen aggregates from it; reading the small checkpointed table
    replaces a dozen re-aggregations of the facts, and cuts the lineage back to them.
    """
    checkpoint_root(facts.sparkSession)
    return key_stats(facts).checkpoint(eager=True)


def sources_of(stats: DataFrame) -> DataFrame:
    return stats.select("source_code").distinct()


def source_summary(stats: DataFrame, rule_codes: Sequence[str],
                   markets: Sequence[str]) -> DataFrame:
    """Per source: rows, declared markets present, filled cells of the declared market by
    rule indicator grid, filled, explained and unexplained values, out-of-range benchmarks
    and rows of repeated keys. Several checks of one report read this one aggregate."""
    return stats.groupBy("source_code").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct(F.when(known("country_code", markets), F.col("country_code")))
        .alias("n_markets"),
        count_if(known("country_code", markets) & known("indicator_code", rule_codes)
                 & (F.col("n_filled") > 0)).alias("filled_cells"),
        F.sum("n_filled").alias("filled"), F.sum("n_explained").alias("explained"),
        F.sum("n_unexplained").alias("unexplained"), F.sum("n_bench_oor").alias("n_bench_oor"),
        F.sum(F.when(F.col("n_rows") > 1, F.col("n_rows")).otherwise(F.lit(0)))
        .alias("duplicate_rows"))


def indicator_summary(stats: DataFrame, rule_codes: Sequence[str], markets: Sequence[str],
                      per_source: DataFrame | None = None) -> DataFrame:
    """Per source and rule indicator, also when the source has no row for it: value counts,
    declared markets with a value, markets with unexplained gaps, the source's declared
    markets, and whether any row exists (``present``)."""
    per_source = per_source if per_source is not None else source_summary(stats, rule_codes,
                                                                           markets)
    per = (stats.filter(known("indicator_code", rule_codes))
           .groupBy("source_code", "indicator_code")
           .agg(F.sum("n_filled").alias("filled"), F.sum("n_explained").alias("explained"),
                F.sum("n_unexplained").alias("unexplained"),
                count_if(known("country_code", markets) & (F.col("n_filled") > 0))
                .alias("markets_filled"),
                F.array_sort(F.collect_set(F.when(F.col("n_unexplained") > 0,
                                                  F.col("country_code"))))
                .alias("unexplained_markets")))
    grid = with_codes(per_source.select("source_code", "n_markets"), rule_codes)
    out = grid.join(per, ["source_code", "indicator_code"], "left")
    return out.select(
        "source_code", "indicator_code", F.col("filled").isNotNull().alias("present"),
        *[_zero(c).alias(c) for c in ["filled", "explained", "unexplained", "markets_filled"]],
        F.col("n_markets").cast("bigint").alias("n_markets"),
        F.coalesce(F.col("unexplained_markets"), F.array().cast("array<string>"))
        .alias("unexplained_markets"))


def classify_missing(facts: DataFrame) -> DataFrame:
    return facts.select("source_code", "country_code", "indicator_code", "landed_at",
                        value_state(F.col("value_pct"), F.col("extraction_note")).alias("state"))


def market_deviation(facts: DataFrame) -> DataFrame:
    return facts.select("source_code", "country_code", "indicator_code", "landed_at",
                        (clean_pct("value_pct") - clean_pct("global_avg_pct")).alias("deviation_pp"))


def change_pp(value: str = "value_pct", previous: str = "year_prev_pct") -> Column:
    """``value - previous`` on exact decimals, rounded half-up to 2 places; NULL if either is."""
    diff = exact_decimal(clean_pct(value)) - exact_decimal(clean_pct(previous))
    return round_half_up(diff, 2)


def global_change(global_facts: DataFrame) -> DataFrame:
    return global_facts.select("source_code", "indicator_code", "landed_at",
                               change_pp().alias("change_pp"))


def dataset_shape(stats: DataFrame) -> DataFrame:
    return stats.groupBy("source_code").agg(
        F.count_distinct("country_code").alias("n_markets"),
        F.count_distinct("indicator_code").alias("n_indicators"),
        F.sum("n_rows").cast("bigint").alias("n_rows"))


def coverage_by_indicator(stats: DataFrame, rule_codes: Sequence[str],
                          markets: Sequence[str]) -> DataFrame:
    per = indicator_summary(stats, rule_codes, markets)
    missing = F.col("n_markets") - F.col("markets_filled")
    return per.select(
        "source_code", "indicator_code", "filled", "explained", "unexplained", "n_markets",
        "markets_filled", missing.cast("bigint").alias("missing"),
        F.when(missing == 0, F.lit("complete"))
        .when((F.col("markets_filled") == 0) & (F.col("n_markets") > 0), F.lit("empty"))
        .otherwise(F.lit("partial")).alias("status"))


def coverage_total(stats: DataFrame, rule_codes: Sequence[str], markets: Sequence[str],
                   per_source: DataFrame | None = None) -> DataFrame:
    per_source = per_source if per_source is not None else source_summary(stats, rule_codes,
                                                                           markets)
    expected = F.col("n_markets") * F.lit(len(set(rule_codes)))
    return per_source.select(
        "source_code", expected.cast("bigint").alias("expected_cells"),
        F.col("filled_cells").cast("bigint").alias("filled_cells"),
        F.when(expected > 0, F.lit(100.0) * F.col("filled_cells") / expected)
        .alias("coverage_pct"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("explained").cast("bigint").alias("explained"),
        F.col("unexplained").cast("bigint").alias("unexplained"))


def indicator_matrix(stats: DataFrame, rule_codes: Sequence[str]) -> DataFrame:
    """Market by indicator matrix of mean values per source; one column per rule code."""
    codes = list(dict.fromkeys(rule_codes))
    cells = stats.filter(known("indicator_code", codes))
    rows = stats.select("source_code", "country_code").distinct()
    wide = (cells.groupBy("source_code", "country_code")
            .pivot("indicator_code", codes).agg(F.first("value_mean")))
    out = rows.join(wide, ["source_code", "country_code"], "left")
    return out.select("source_code", "country_code",
                      *[F.col(f"`{c}`").cast("double").alias(c) for c in codes])


def top_market_deviations(stats: DataFrame, rule_codes: Sequence[str], k: int = 3) -> DataFrame:
    dev = (stats.filter(known("indicator_code", rule_codes)
                        & F.col("value_mean").isNotNull() & F.col("bench_mean").isNotNull())
           .select("source_code", "indicator_code", "country_code",
                   F.col("value_mean").alias("value_pct"),
                   F.col("bench_mean").alias("global_avg_pct"),
                   (F.col("value_mean") - F.col("bench_mean")).alias("deviation_pp")))
    w = Window.partitionBy("source_code", "indicator_code").orderBy(
        F.abs("deviation_pp").desc(), F.col("country_code").asc())
    ranked = dev.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("source_code", "indicator_code", F.col("rank").cast("int"),
                         "country_code", "value_pct", "global_avg_pct", "deviation_pp")


def approx_indicator_quantiles(facts: DataFrame, rule_codes: Sequence[str],
                               accuracy: int = 10_000) -> DataFrame:
    """Quartiles per rule indicator from a mergeable sketch (within 1/accuracy of rank)."""
    v = clean_pct("value_pct")
    vals = facts.filter(known("indicator_code", rule_codes) & v.isNotNull()
                        & (v >= 0) & (v <= 100)).select("indicator_code", v.alias("v"))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    agg = vals.groupBy("indicator_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("indicator_code", F.col("n").cast("bigint"),
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"))


FACT_COLUMNS = ["source_code", "country_name", "country_code", "indicator_code",
                "indicator_label", "respondent_type", "value_pct", "global_avg_pct",
                "page_number", "extraction_note", "landed_at"]


def latest_fact_snapshot(facts: DataFrame) -> DataFrame:
    """The latest landed row per key: greatest landed_at, then value (NULL/NaN lowest), then
    note (NULL lowest). A ``max`` over a struct is a partial aggregate, so hot keys fold
    map-side."""
    order = F.struct(F.col("landed_at").alias("k1"), clean_pct("value_pct").alias("k2"),
                     F.col("extraction_note").alias("k3"),
                     F.struct(*[F.col(c) for c in FACT_COLUMNS]).alias("row"))
    best = facts.groupBy(*KEY).agg(F.max(order).alias("m"))
    return best.select(*[F.col("m.row")[c].alias(c) for c in FACT_COLUMNS]).withColumn(
        "value_pct", clean_pct("value_pct")).withColumn(
        "global_avg_pct", clean_pct("global_avg_pct"))


def split_source_code(code: Column) -> tuple[Column, Column]:
    """``SERIES_YYYY`` into series and year (the 4 digits after the last underscore)."""
    pattern = r"^(.*)_([0-9]{4})$"
    return (F.regexp_extract(code, pattern, 1),
            F.regexp_extract(code, pattern, 2).try_cast("int"))


def edition_change_by_market(stats: DataFrame) -> DataFrame:
    series, year = split_source_code(F.col("source_code"))
    vals = (stats.filter(F.col("value_mean").isNotNull())
            .select(series.alias("series"), year.alias("survey_year"), "country_code",
                    "indicator_code", F.col("value_mean").alias("value_pct"))
            .filter(F.col("survey_year").isNotNull()))
    editions = (stats.select(series.alias("series"), year.alias("survey_year"))
                .filter(F.col("survey_year").isNotNull()).distinct())
    w = Window.partitionBy("series").orderBy("survey_year")
    prev = editions.withColumn("prev_year", F.lag("survey_year").over(w))
    cur = vals.join(prev, ["series", "survey_year"], "left")
    before = vals.select("series", F.col("survey_year").alias("prev_year"), "country_code",
                         "indicator_code", F.col("value_pct").alias("prev_value_pct"))
    out = cur.join(before, ["series", "prev_year", "country_code", "indicator_code"], "left")
    return out.select("series", F.col("survey_year").cast("int"), "country_code",
                      "indicator_code", "value_pct", F.col("prev_year").cast("int"),
                      "prev_value_pct",
                      (F.col("value_pct") - F.col("prev_value_pct")).alias("change_pp"))


def verify_market_load(stats: DataFrame) -> DataFrame:
    agg = stats.groupBy("source_code").agg(
        F.sum("n_rows").alias("n_rows"), F.count_distinct("country_code").alias("n_markets"),
        F.count_distinct("indicator_code").alias("n_indicators"),
        F.sum("n_filled").alias("n_values"), F.sum("n_explained").alias("n_explained"),
        F.sum("n_unexplained").alias("n_unexplained"))
    return agg.select("source_code", *[F.col(c).cast("bigint").alias(c) for c in
                                       ["n_rows", "n_markets", "n_indicators", "n_values",
                                        "n_explained", "n_unexplained"]],
                      (F.col("n_unexplained") > 0).alias("flagged"))


def verify_global_load(global_facts: DataFrame) -> DataFrame:
    """Counts per source and theme plus a total row (theme NULL) per source."""
    g = global_facts.select("source_code", "theme",
                            clean_pct("value_pct").alias("v"), clean_pct("year_prev_pct").alias("p"))
    agg = g.rollup("source_code", "theme").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("p").alias("n_prev"),
        count_if(F.col("v").isNotNull() & F.col("p").isNotNull()).alias("n_change"),
        F.grouping_id().alias("_g"))
    return agg.filter(F.col("_g") < 3).select(
        "source_code", "theme", *[F.col(c).cast("bigint").alias(c)
                                  for c in ["n_rows", "n_prev", "n_change"]])


def talent_employer_gap(stats: DataFrame, rule_codes: Sequence[str]) -> DataFrame:
    """Per source, market and question asked of both groups: the talent value, the employer
    value and their gap in points.

    A question is a pair of rule codes that differ only in the ``talent_``/``employer_``
    prefix. Values are market means of non-NULL values, as in the indicator matrix.
    """
    codes = set(rule_codes)
    topics = sorted(c[len("talent_"):] for c in codes
                    if c.startswith("talent_") and "employer_" + c[len("talent_"):] in codes)
    if not topics:
        return stats.sparkSession.createDataFrame(
            [], "source_code string, country_code string, topic string, talent_pct double, "
                "employer_pct double, gap_pp double")
    vals = stats.filter(F.col("value_mean").isNotNull()).select(
        "source_code", "country_code", "indicator_code", "value_mean")
    talent = vals.filter(known("indicator_code", [f"talent_{t}" for t in topics])).select(
        "source_code", "country_code",
        F.regexp_replace("indicator_code", "^talent_", "").alias("topic"),
        F.col("value_mean").alias("talent_pct"))
    employer = vals.filter(known("indicator_code", [f"employer_{t}" for t in topics])).select(
        "source_code", "country_code",
        F.regexp_replace("indicator_code", "^employer_", "").alias("topic"),
        F.col("value_mean").alias("employer_pct"))
    both = talent.join(employer, ["source_code", "country_code", "topic"])
    return both.select("source_code", "country_code", "topic", "talent_pct", "employer_pct",
                       (F.col("talent_pct") - F.col("employer_pct")).alias("gap_pp"))


def market_rank(stats: DataFrame, rule_codes: Sequence[str]) -> DataFrame:
    """Per source and rule indicator, each market's rank by mean value (1 = highest; ties
    share a rank) and its percentile among the source's markets with a value."""
    vals = stats.filter(known("indicator_code", rule_codes) & F.col("value_mean").isNotNull())
    w = Window.partitionBy("source_code", "indicator_code").orderBy(F.col("value_mean").desc())
    return vals.select(
        "source_code", "indicator_code", "country_code", F.col("value_mean").alias("value_pct"),
        F.rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("source_code", "indicator_code"))
        .cast("bigint").alias("n_markets"),
        (F.lit(100.0) * (F.lit(1.0) - F.percent_rank().over(w))).alias("percentile"))


def compare_sources(stats: DataFrame, gate: DataFrame) -> DataFrame:
    """What the sources of a year that pass ``gate`` say about each market and indicator.

    Such a source has one value per key at most. Ties go to the smallest source code.
    """
    year = split_source_code(F.col("source_code"))[1]
    values = (stats.where("value_mean is not null").join(gate.where("passed").select("source_code"), "source_code", "left_semi")
              .select(year.alias("survey_year"), *KEY, F.col("value_mean").alias("value")).where("survey_year is not null"))
    lowest = F.min(F.struct("value", "source_code"))
    highest = F.min(F.struct((-F.col("value")).alias("minus"), "source_code"))
    return values.groupBy("survey_year", "country_code", "indicator_code").agg(
        F.count(F.lit(1)).alias("n_sources"), F.avg("value").alias("mean_pct"), F.min("value").alias("min_pct"), F.max("value").alias("max_pct"),
        lowest["source_code"].alias("lowest_source"), highest["source_code"].alias("highest_source"))

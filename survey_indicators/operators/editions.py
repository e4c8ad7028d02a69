"""Comparisons between the yearly editions of a report series.

A source code is a series, an underscore and a year; sources with other codes are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import clean_pct
from .metrics import split_source_code


def _by_edition(table: DataFrame) -> DataFrame:
    """``table`` with ``series`` and ``survey_year`` in place of ``source_code``."""
    series, year = split_source_code(F.col("source_code"))
    return table.select(series.alias("series"), year.alias("survey_year"), "*").drop("source_code").where("survey_year is not null")


def with_previous_year(table: DataFrame) -> DataFrame:
    """``table`` (series, survey_year, ...) with ``prev_year``, the series' edition before.

    The window is over a series' years, not over its rows.
    """
    years = Window.partitionBy("series").orderBy("survey_year")
    editions = table.select("series", "survey_year").distinct().withColumn("prev_year", F.lag("survey_year").over(years))
    return table.join(editions, ["series", "survey_year"])


def _with_previous(table: DataFrame, value: str, previous: str) -> DataFrame:
    """``table`` with ``value`` of the same indicator in the edition ``prev_year``, as ``previous``."""
    before = table.select("series", F.col("survey_year").alias("prev_year"), "indicator_code", F.col(value).alias(previous))
    return table.join(before, ["series", "prev_year", "indicator_code"], "left")


def benchmark_trend(facts: DataFrame) -> DataFrame:
    """Per series, edition and indicator: the benchmark that most rows state, against the edition before."""
    stated = _by_edition(facts.select("source_code", "indicator_code", clean_pct("global_avg_pct").alias("benchmark")))
    votes = stated.groupBy("series", "survey_year", "indicator_code", "benchmark").agg(F.count(F.lit(1)).alias("n"))
    # The most votes, then the smallest benchmark. An edition counts even if it states none.
    vote = F.when(F.col("benchmark").isNotNull(), F.struct((-F.col("n")).alias("minus"), "benchmark"))
    winners = votes.groupBy("series", "survey_year", "indicator_code").agg(F.min(vote)["benchmark"].alias("benchmark_pct"))
    trend = _with_previous(with_previous_year(winners), "benchmark_pct", "prev_benchmark_pct").where("benchmark_pct is not null")
    return trend.select("series", "survey_year", "indicator_code", "benchmark_pct", "prev_year", "prev_benchmark_pct",
                        (F.col("benchmark_pct") - F.col("prev_benchmark_pct")).alias("change_pp"))


def restated_previous(global_facts: DataFrame) -> DataFrame:
    """Each quoted previous figure against what the edition before published, and the latest earlier
    edition that published exactly this figure.

    That edition is found as of the quoting one: published and quoted figures stand in one window per
    series, indicator and figure, in order of years, and a quote takes the last publication before it.
    """
    figures = _by_edition(global_facts.select("source_code", "indicator_code", "landed_at", clean_pct("value_pct").alias("value"),
                                              clean_pct("year_prev_pct").alias("quoted")))
    last = figures.groupBy("series", "survey_year", "indicator_code").agg(
        F.max(F.struct("landed_at", "value", "quoted")).alias("row")).select("series", "survey_year", "indicator_code", "row.value", "row.quoted")
    rows = _with_previous(with_previous_year(last), "value", "published_pct")
    # Adding zero makes a negative zero equal to zero.
    events = rows.select("*", F.inline(F.array(
        F.struct(F.lit(False).alias("quotes"), (F.col("value") + 0.0).alias("figure")),
        F.struct(F.lit(True).alias("quotes"), (F.col("quoted") + 0.0).alias("figure"))))).where("figure is not null")
    earlier = (Window.partitionBy("series", "indicator_code", "figure").orderBy("survey_year")
               .rangeBetween(Window.unboundedPreceding, -1))
    found = events.withColumn("matched_year", F.max(F.when(~F.col("quotes"), F.col("survey_year"))).over(earlier)).where("quotes")
    return found.select("series", "survey_year", "indicator_code", F.col("quoted").alias("stated_prev_pct"), "prev_year", "published_pct",
                        (F.col("quoted") - F.col("published_pct")).alias("difference_pp"), "matched_year")

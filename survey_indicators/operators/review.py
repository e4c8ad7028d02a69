"""Lists for people who keep the extraction rules and the curated figures: what to look at, and why."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import Rule
from ..functions.values import clean_pct, exact_decimal
from .extract import CASE_INSENSITIVE, pattern_hit, rule_text
from .layout import PAGE_KEY

# Groups that a pattern names or refers to by number keep their meaning only in a pattern of their own.
_OWN_GROUPS = re.compile(r"\\[1-9k]|\(\?<[A-Za-z]")


def disputed_extractions(paged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The (page, rule) pairs whose patterns, each tried alone, give different numbers.

    A pattern alone is tried on the rule's band and on the page only after a miss there. Each hit is
    kept with its scope, so the value of all patterns together (any band hit before any page hit) comes
    from the same searches.
    """
    def tries(rule: Rule) -> Column:
        hits = [F.coalesce(F.concat(F.lit("b"), pattern_hit(rule_text(rule), p)), F.concat(F.lit("p"), pattern_hit(F.col("page_text"), p)))
                for p in rule.patterns]
        return F.array(*hits).cast("array<string>")

    items = F.array(*[F.struct(F.lit(r.code).alias("indicator_code"), tries(r).alias("tries")) for r in rules])
    # As in the extraction, a higher-order function keeps hundreds of patterns out of one generated method.
    pairs = paged.select(*PAGE_KEY, F.inline(F.transform(items, lambda item: item)))

    def number(hit: Column) -> Column:
        return F.substr(hit, F.lit(2)).try_cast("double")

    hits = F.filter("tries", lambda t: t.isNotNull())
    of_band = F.filter("tries", lambda t: t.startswith("b"))
    value = number(F.coalesce(F.get(of_band, F.lit(0)), F.get(hits, F.lit(0))))
    found = F.array_sort(F.array_distinct(F.filter(F.transform(hits, number), lambda v: v.isNotNull())))
    return pairs.select(*PAGE_KEY, "indicator_code", value.alias("value_pct"), found.alias("found_pcts")).where(F.size("found_pcts") > 1)


def _read_by_a_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether any pattern of any rule matches; most patterns are alternatives of one search."""
    patterns = list(dict.fromkeys(p for r in rules for p in r.patterns))
    alone = [p for p in patterns if _OWN_GROUPS.search(p)]
    joined = "|".join(f"(?:{p})" for p in patterns if p not in alone)
    found = F.lit(False)
    for pattern in [joined, *alone] if joined else alone:
        found = found | text.rlike(CASE_INSENSITIVE + pattern)
    return found


def unmatched_statements(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The wordings of statements with a percentage that no rule reads, with how often they occur.

    ``texts`` has doc_id, page_number and text. A statement ends with '.', '!' or '?' before a space;
    wordings that differ only in their numbers are one.
    """
    statements = texts.select(*PAGE_KEY, F.explode(F.split("text", r"(?<=[.!?])(?= )")).alias("statement"))
    unread = statements.select(*PAGE_KEY, F.trim("statement").alias("statement")).where(
        F.col("statement").rlike("[0-9]%") & ~_read_by_a_rule(F.col("statement"), rules))
    wording = F.regexp_replace(F.lower("statement"), r"[0-9]+(?:[.,][0-9]+)*", "#")
    # Counts per page come first, so that a wording on every page is folded before it is shuffled by itself.
    pages = unread.groupBy(wording.alias("wording"), *PAGE_KEY).agg(F.count(F.lit(1)).alias("n"))
    documents = pages.groupBy("wording", "doc_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_pages"))
    return documents.groupBy("wording").agg(F.sum("n").alias("n_statements"), F.sum("n_pages").alias("n_pages"),
                                            F.count(F.lit(1)).alias("n_documents"))


def quoted_figures(global_facts: DataFrame) -> DataFrame:
    """Whether the notes of each report-wide figure quote it and its previous figure, and on which pages.

    A previous figure also counts as quoted if the notes quote the change between the two.
    """
    # Each number is read whole, with what follows it.
    numbers = F.regexp_extract_all("notes", F.lit(r"[0-9]+(?:\.[0-9]+)?(?:%|pp| percentage points)?"), F.lit(0))

    def quoted(ending: str) -> Column:
        return F.transform(F.filter(F.coalesce("numbers", F.array().cast("array<string>")), lambda n: n.rlike(ending)),
                           lambda n: F.regexp_extract(n, r"^[0-9.]+", 0).cast("double"))

    value, previous = F.col("value_pct"), F.col("year_prev_pct")
    change = F.round(F.abs(exact_decimal(value) - exact_decimal(previous)), 2).cast("double")
    pages = F.regexp_extract("notes", r"^p\.([0-9]+(?:/[0-9]+)*)", 1)
    rows = global_facts.select("source_code", "indicator_code", clean_pct("value_pct").alias("value_pct"),
                               clean_pct("year_prev_pct").alias("year_prev_pct"), "notes", numbers.alias("numbers"))
    by_change = F.coalesce(F.array_contains(quoted("p"), change), F.lit(False))
    return rows.select(
        "source_code", "indicator_code", "value_pct", "year_prev_pct",
        F.when(F.coalesce(pages, F.lit("")) == "", F.array()).otherwise(F.split(pages, "/")).cast("array<int>").alias("pages"),
        F.when(value.isNotNull(), F.array_contains(quoted("%"), value)).alias("value_quoted"),
        F.when(previous.isNotNull(), F.array_contains(quoted("%"), previous) | by_change).alias("prev_quoted"))

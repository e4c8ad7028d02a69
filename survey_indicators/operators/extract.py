"""Rule-based extraction of one percentage per (mapped page, indicator rule).

Each rule holds ordered, case-insensitive regular expressions whose first group is the value.
Rules are fixed configuration, so they are compiled into literal Column expressions: every
pattern is a literal ``regexp_extract`` that Spark compiles once per task, and a cascade is a
``coalesce`` that stops at the first pattern that matches. The band try and the page fallback
are one more ``coalesce``, so the page text is only searched when the band text misses.

A cascade result is encoded as ``"<scope>|<pattern index>:<matched text>"`` so that the winning
pattern, its scope and its value come out of one short-circuiting expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import NOT_IN_REPORT, Override, Rule
from ..functions.values import clean_pct, col_of
from .layout import (BAND_BOUNDS, LINE_HEIGHT, PAGE_KEY, ordered_word_lists,
                     page_and_band_texts, word_struct)

CASE_INSENSITIVE = "(?iu)"
TEXT_COLUMNS = ["page_text", "band_1", "band_2", "band_3"]


def group_count(pattern: str) -> int:
    """Number of capturing groups of a pattern (1 when it cannot be compiled here)."""
    try:
        return max(re.compile(pattern).groups, 1)
    except re.error:
        return 1


def pattern_hit(text: Column, pattern: str) -> Column:
    """The first non-empty group of the leftmost match of ``pattern``, or NULL."""
    flagged = CASE_INSENSITIVE + pattern
    groups = [F.nullif(F.regexp_extract(text, flagged, g), F.lit(""))
              for g in range(1, group_count(pattern) + 1)]
    return groups[0] if len(groups) == 1 else F.coalesce(*groups)


def cascade(text: Column, patterns: Sequence[str]) -> Column:
    """``"<index>:<text>"`` of the first pattern in list order that matches, else NULL."""
    tries = [F.concat(F.lit(f"{i}:"), pattern_hit(text, p)) for i, p in enumerate(patterns, 1)]
    if not tries:
        return F.lit(None).cast("string")
    return tries[0] if len(tries) == 1 else F.coalesce(*tries)


def rule_text(rule: Rule) -> Column:
    """The text a rule searches first: its band's text, or the page text without a band."""
    return F.col(f"band_{rule.band}") if rule.band in (1, 2, 3) else F.col("page_text")


def rule_hit(rule: Rule, fallback: bool = True) -> Column:
    first = F.concat(F.lit("band|"), cascade(rule_text(rule), rule.patterns))
    if not fallback or rule.band not in (1, 2, 3):
        return first
    return F.coalesce(first, F.concat(F.lit("page|"), cascade(F.col("page_text"), rule.patterns)))


def decode_hit(hit: Column) -> dict[str, Column]:
    """Scope, 1-based pattern index and numeric value of an encoded hit."""
    rest = F.substr(hit, F.instr(hit, "|") + 1)
    matched = F.substr(rest, F.instr(rest, ":") + 1)
    return {
        "scope": F.substring_index(hit, "|", 1),
        "pattern_index": F.substring_index(rest, ":", 1).cast("int"),
        "value_pct": matched.try_cast("double"),
    }


def mapped_page_texts(words: DataFrame, page_map: DataFrame,
                      bounds: tuple[float, float] = BAND_BOUNDS,
                      line_height: float = LINE_HEIGHT) -> DataFrame:
    """Every page map row with its page text and three band texts ('' for a wordless page).

    One empty marker row per mapped page is added to the words, and both are tagged with
    their page's map row by an inner join on the page key, which drops the words of unmapped
    pages before the one shuffle of the words. One aggregation on that partitioning then
    builds every page's word list - empty for a page with only its marker - so wordless pages
    need no second pass, and the rule matching that follows runs on as many partitions as
    the words.
    """
    map_cols = page_map.columns
    w = word_struct(bounds, line_height)
    word_rows = words.select(*PAGE_KEY, w.alias("w"))
    markers = page_map.select(*PAGE_KEY, F.lit(None).cast(_struct_type(words, w)).alias("w"))
    tagged = word_rows.unionByName(markers).join(page_map, PAGE_KEY, "inner")
    lists = ordered_word_lists(tagged, map_cols)
    texts = page_and_band_texts(lists.withColumn("has_words", F.size("words") > 0))
    return texts.select(*map_cols, "has_words", *TEXT_COLUMNS)


def _struct_type(words: DataFrame, w: Column):
    """The data type of the word struct over ``words``."""
    return words.select(w.alias("w")).schema["w"].dataType


def indicator_grid(page_map: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every page map row with every rule: the dense grid the extraction fills."""
    items = [F.struct(F.lit(r.code).alias("indicator_code"),
                      F.lit(r.band).cast("int").alias("band")) for r in rules]
    return page_map.select("doc_id", "page_number", "country_code",
                           F.inline(F.array(*items)))


def extract_rules(paged: DataFrame, rules: Sequence[Rule], fallback: bool = True) -> DataFrame:
    """One row per (page row, rule) with the rule's attributes and the decoded hit.

    ``paged`` carries the page map columns and the four texts. The result has the page map
    columns plus indicator_code, indicator_label, respondent_type, global_avg_pct, band,
    value_pct, pattern_index and scope (NULL value, index and scope on a miss).
    """
    keep = [c for c in paged.columns if c not in TEXT_COLUMNS]
    items = [F.struct(F.lit(r.code).alias("indicator_code"),
                      F.lit(r.label).cast("string").alias("indicator_label"),
                      F.lit(r.respondent_type).cast("string").alias("respondent_type"),
                      F.lit(r.global_avg).cast("double").alias("global_avg_pct"),
                      F.lit(r.band).cast("int").alias("band"),
                      rule_hit(r, fallback).alias("hit")) for r in rules]
    # The rule expressions run inside a higher-order function, which Spark evaluates without
    # generated code: a few hundred literal regexes in one generated method exceed the JVM's
    # 64 KB limit, and matching, not code generation, dominates the cost here.
    hits = F.transform(F.array(*items), lambda item: item)
    exploded = paged.select(*keep, F.inline(hits))
    decoded = decode_hit(F.col("hit"))
    return exploded.select(*keep, "indicator_code", "indicator_label", "respondent_type",
                           "global_avg_pct", "band", decoded["value_pct"].alias("value_pct"),
                           decoded["pattern_index"].alias("pattern_index"),
                           decoded["scope"].alias("scope"))


def override_note(overrides: Sequence[Override], code, entity) -> Column:
    """The smallest note of the overrides that apply to a row, or NULL.

    An override applies when its indicator equals the row's and the row's entity being in
    the override's set equals ``inside``.
    """
    code, entity = col_of(code), col_of(entity)
    notes = [F.when((code == F.lit(o.indicator_code))
                    & (entity.isin(list(o.entities)) == F.lit(o.inside)), F.lit(o.note))
             for o in overrides]
    if not notes:
        return F.lit(None).cast("string")
    return notes[0] if len(notes) == 1 else F.least(*notes)


def apply_overrides(facts: DataFrame, overrides: Sequence[Override],
                    default_note: str | None = None, hit_note: str | None = None,
                    code: str = "indicator_code", entity: str = "country_code",
                    value: str = "value_pct", note: str = "extraction_note") -> DataFrame:
    """Blank overridden values and record why.

    With ``default_note`` set, a remaining miss gets that note and a hit gets ``hit_note``
    (the extraction's behaviour); otherwise other rows keep their value and note. NaN values
    become NULL either way.
    """
    ov = override_note(overrides, code, entity)
    v = clean_pct(value)
    if default_note is None:
        other_note = F.col(note) if note in facts.columns else F.lit(None).cast("string")
    else:
        other_note = F.when(v.isNull(), F.lit(default_note)).otherwise(F.lit(hit_note))
    return (facts.withColumn("_override", ov)
            .withColumn(value, F.when(F.col("_override").isNotNull(), F.lit(None))
                        .otherwise(v).cast("double"))
            .withColumn(note, F.coalesce(F.col("_override"), other_note))
            .drop("_override"))


FACT_COLUMNS = ["doc_id", "page_number", "country_name", "country_code", "indicator_code",
                "indicator_label", "respondent_type", "value_pct", "global_avg_pct",
                "extraction_note"]


def extract_market_indicators(words: DataFrame, page_map: DataFrame, rules: Sequence[Rule],
                              overrides: Sequence[Override],
                              bounds: tuple[float, float] = BAND_BOUNDS,
                              line_height: float = LINE_HEIGHT,
                              default_note: str = NOT_IN_REPORT, hit_note: str = "",
                              with_audit: bool = False) -> DataFrame:
    """Positioned words to one fact row per (page map row, rule), overrides applied.

    With ``with_audit`` the rows also carry the winning pattern, its scope and whether the
    page had any words.
    """
    paged = mapped_page_texts(words, page_map, bounds, line_height)
    pairs = extract_rules(paged, rules, fallback=True)
    facts = apply_overrides(pairs, overrides, default_note=default_note, hit_note=hit_note)
    cols = FACT_COLUMNS + (["pattern_index", "scope", "has_words"] if with_audit else [])
    return facts.select(*cols)

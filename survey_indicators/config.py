"""Fixed configuration tables: extraction rules, overrides, null budgets, consistency rules
and the declared market list.

These tables do not grow with the data. They are read once and
compiled into Column expressions (regular expressions, ``isin`` sets, literal arrays), so that
no data-sized table ever needs a broadcast or a driver round trip.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .sources.tables import read_table

# Note prefix that marks a missing value as explained (case-sensitive, untrimmed).
NOT_IN_REPORT = "not in report"


@dataclass(frozen=True)
class Rule:
    code: str
    label: str | None
    respondent_type: str | None
    global_avg: float | None
    band: int | None
    patterns: tuple[str, ...]


@dataclass(frozen=True)
class Override:
    indicator_code: str
    entities: tuple[str, ...]
    inside: bool
    note: str | None


@dataclass(frozen=True)
class ConsistencyRule:
    indicator_a: str
    op: str
    indicator_b: str
    description: str | None


@dataclass(frozen=True)
class Config:
    rules: tuple[Rule, ...] = ()
    overrides: tuple[Override, ...] = ()
    budgets: dict = field(default_factory=dict)
    consistency: tuple[ConsistencyRule, ...] = ()
    known_markets: tuple[str, ...] = ()

    @property
    def rule_codes(self) -> list[str]:
        return sorted({r.code for r in self.rules if r.code is not None})


def collect_fixed(df: DataFrame) -> list:
    """Collect a configuration table, which doesn't grow with the data."""
    return df.collect()


def rules_from(df: DataFrame) -> tuple[Rule, ...]:
    rows = collect_fixed(df.select("code", "label", "respondent_type", "global_avg", "band",
                                   "patterns"))
    return tuple(Rule(r.code, r.label, r.respondent_type, r.global_avg, r.band,
                      tuple(r.patterns or ())) for r in rows)


def overrides_from(df: DataFrame) -> tuple[Override, ...]:
    rows = collect_fixed(df.select("indicator_code", "entities", "inside", "note"))
    return tuple(Override(r.indicator_code, tuple(r.entities or ()), bool(r.inside), r.note)
                 for r in rows)


def budgets_from(df: DataFrame) -> dict:
    return {r.indicator_code: r.allowed
            for r in collect_fixed(df.select("indicator_code", "allowed"))}


def consistency_from(df: DataFrame) -> tuple[ConsistencyRule, ...]:
    rows = collect_fixed(df.select("indicator_a", "op", "indicator_b", "description"))
    return tuple(ConsistencyRule(r.indicator_a, r.op, r.indicator_b, r.description)
                 for r in rows)


def known_markets_from(dictionary: DataFrame, table: str = "market_facts",
                       column: str = "country_code") -> tuple[str, ...]:
    rows = collect_fixed(dictionary.filter((dictionary.table_name == table)
                                           & (dictionary.column_name == column))
                         .select("allowed_values"))
    values = set()
    for r in rows:
        values.update(v for v in (r.allowed_values or ()) if v is not None)
    return tuple(sorted(values))


def load_config(spark: SparkSession, base_dir: str, *, rules: bool = True,
                overrides: bool = True, budgets: bool = True, consistency: bool = True,
                markets: bool = True) -> Config:
    """Read the fixed configuration tables of ``base_dir``."""
    return Config(
        rules=rules_from(read_table(spark, base_dir, "indicator_rules")) if rules else (),
        overrides=(overrides_from(read_table(spark, base_dir, "rule_overrides"))
                   if overrides else ()),
        budgets=budgets_from(read_table(spark, base_dir, "null_budgets")) if budgets else {},
        consistency=(consistency_from(read_table(spark, base_dir, "consistency_rules"))
                     if consistency else ()),
        known_markets=(known_markets_from(read_table(spark, base_dir, "column_dictionary"))
                       if markets else ()),
    )

"""Percentages and the three states of a value: filled, explained missing, unexplained."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import NOT_IN_REPORT


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_pct(c) -> Column:
    """A percentage with NaN turned into NULL (Spark orders NaN above every number)."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_explained(value, note, prefix: str = NOT_IN_REPORT) -> Column:
    """Missing with a reason: the value is NULL (or NaN) and the note starts with ``prefix``.

    The prefix test is case-sensitive and untrimmed; a NULL note gives no reason.
    """
    return clean_pct(value).isNull() & F.coalesce(col_of(note).startswith(prefix), F.lit(False))


def is_unexplained(value, note, prefix: str = NOT_IN_REPORT) -> Column:
    return clean_pct(value).isNull() & ~F.coalesce(col_of(note).startswith(prefix), F.lit(False))


def value_state(value, note, prefix: str = NOT_IN_REPORT) -> Column:
    return (F.when(clean_pct(value).isNotNull(), F.lit("filled"))
            .when(is_explained(value, note, prefix), F.lit("explained"))
            .otherwise(F.lit("unexplained")))


def out_of_range(c, lo: float = 0.0, hi: float = 100.0) -> Column:
    """True for a value outside ``[lo, hi]``; NULL and NaN are never out of range."""
    v = clean_pct(c)
    return F.coalesce((v < lo) | (v > hi), F.lit(False))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def exact_decimal(c, scale: int = 15) -> Column:
    """A double as the decimal of its shortest text form, for exact subtraction."""
    return col_of(c).cast(f"decimal(32,{scale})")


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Half-up rounding on an exact decimal, returned as double."""
    return F.round(c, digits).cast("double")

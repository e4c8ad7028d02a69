"""Text normalisation applied to report text before any pattern is matched."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import col_of

# Whitespace as Python's ``str.isspace`` sees it: Java's Unicode ``\s`` plus the four
# information separators U+001C..U+001F that Java leaves out.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"
PAY_BENEFITS_SPLIT = r"(?iuU)pay/[\s\x{1C}-\x{1F}]+benefits"


def normalize_text(c) -> Column:
    """Normalise report text, in this order.

    1. U+2018 and U+2019 become an apostrophe, U+2013 and U+2014 a hyphen.
    2. ``pay/`` followed by whitespace and ``benefits`` (any case) becomes ``pay/benefits``.
    3. Every whitespace run, no-break spaces included, becomes one space.
    4. Leading and trailing spaces are removed.

    Applying it twice changes nothing.
    """
    t = F.translate(col_of(c), "‘’–—", "''--")
    t = F.regexp_replace(t, PAY_BENEFITS_SPLIT, "pay/benefits")
    t = F.regexp_replace(t, WHITESPACE_RUN, " ")
    return F.trim(t)

"""Which market a report page is about, told by the market names that its texts mention.

Names are searched through one of their words: a page's words are joined with the names' longest words,
so the work follows the words and never pairs every page with every name. Only the names found this
way are then searched letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_text
from .layout import PAGE_KEY

_LETTER = r"[\p{L}\p{Nd}]"


def _words(text: str) -> Column:
    """The different runs of letters and digits of a text; the empty one belongs to every text."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(f"{_LETTER}+"), F.lit(0))))


def market_names(page_map: DataFrame) -> DataFrame:
    """Each name as it is searched, with the codes it stands for and its longest word."""
    named = page_map.select(F.lower(normalize_text("country_name")).alias("name"), "country_code").where("name <> ''")
    names = named.groupBy("name").agg(F.collect_set("country_code").alias("codes"))
    longest = F.array_max(F.transform(_words("name"), lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    return names.select("name", "codes", longest["word"].alias("word"))


def mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """One row per place where a text (doc_id, page_number, band, text) mentions a name.

    A name must stand free of letters and digits, and places inside that of a longer name don't count.
    """
    key = [*PAGE_KEY, "band"]
    lowered = texts.select(*key, F.lower("text").alias("text"))
    found = lowered.select(*key, "text", F.explode(_words("text")).alias("word")).join(names, "word")
    # The text is cut before every place of the name; the space in front keeps a place at its start.
    literal = F.regexp_replace("name", r"([^\p{L}\p{Nd} ])", r"\\$1")
    place = F.concat(F.lit(f"(?<!{_LETTER})(?="), literal, F.lit(f"(?!{_LETTER}))"))
    pieces = F.transform(F.split(F.concat(F.lit(" "), F.col("text")), place, -1), lambda piece: F.length(piece))
    starts = F.transform(F.sequence(F.lit(1), F.size("pieces") - 1),
                         lambda i: F.aggregate(F.slice("pieces", F.lit(1), i), F.lit(0), lambda a, b: a + b))
    places = (found.select(*key, "name", "codes", pieces.alias("pieces")).where(F.size("pieces") > 1)
              .select(*key, "name", "codes", F.explode(starts).alias("first"))
              .withColumn("last", F.col("first") + F.length("name")))
    # In order of their starts, longer names first, a place lies within an earlier one that reaches as far.
    before = Window.partitionBy(*key).orderBy("first", F.desc("last")).rowsBetween(Window.unboundedPreceding, -1)
    free = F.coalesce(F.max("last").over(before) < F.col("last"), F.lit(True))
    return places.withColumn("free", free).where("free").drop("free")


def page_markets(texts: DataFrame, page_map: DataFrame) -> DataFrame:
    """Per page that mentions a market: the code mentioned most (NULL if several are), how often, and the
    code that ``page_map`` gives."""
    per_code = (mentions(texts, market_names(page_map)).select(*PAGE_KEY, F.explode("codes").alias("country_code"))
                .groupBy(*PAGE_KEY, "country_code").agg(F.count(F.lit(1)).alias("n")))
    codes = per_code.groupBy(*PAGE_KEY).agg(F.max("n").alias("n_mentions"), F.collect_list(F.struct("n", "country_code")).alias("codes"))
    most = F.filter("codes", lambda c: c["n"] == F.col("n_mentions"))
    mapped = page_map.select(*PAGE_KEY, F.col("country_code").alias("mapped_code"))
    return codes.select(*PAGE_KEY, F.when(F.size(most) == 1, most[0]["country_code"]).alias("country_code"), "n_mentions").join(
        mapped, PAGE_KEY, "left")


def as_page_map(found: DataFrame, page_map: DataFrame) -> DataFrame:
    """The pages of ``found`` that have one market, as a page map with each market's first name."""
    names = page_map.groupBy("country_code").agg(F.min("country_name").alias("country_name"))
    return found.where("country_code is not null").join(names, "country_code").select(*PAGE_KEY, "country_name", "country_code")

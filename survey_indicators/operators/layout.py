"""Page layout: words to layout columns (bands) and to reading-order text.

A report page is read as positioned words. Each word goes to a band by its left edge, and a
band's text is its words ordered by line (the top edge bucketed to ``line_height`` points with
half-even rounding), then by left edge, then by reader order. All texts of a page come from one
aggregation keyed by ``(doc_id, page_number)``, so the words are shuffled once and a group is
never larger than one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_text

# Report layout: left-edge bounds of the three text columns in points (pages are 1,440 wide),
# and the height in points of the buckets that group words into lines.
BAND_BOUNDS = (480.0, 960.0)
LINE_HEIGHT = 5.0
# Words that one task tells apart; more words make more tasks, not larger ones.
TASK_WORDS = 500_000
PAGE_KEY = ["doc_id", "page_number"]
WORD_KEY = ["doc_id", "page_number", "word_seq"]


def band_of(x0: Column, bounds: tuple[float, float] = BAND_BOUNDS) -> Column:
    """Band 1 left of ``bounds[0]``, band 2 up to ``bounds[1]``, else band 3 (half-open)."""
    return (F.when(x0 < bounds[0], F.lit(1)).when(x0 < bounds[1], F.lit(2))
            .otherwise(F.lit(3)))


def line_of(top: Column, line_height: float = LINE_HEIGHT) -> Column:
    """The line bucket of a word: half-even ``round(top / h) * h``."""
    return F.bround(top / F.lit(line_height), 0) * F.lit(line_height)


def distinct_words(words: DataFrame) -> DataFrame:
    """One row per ``(doc_id, page_number, word_seq)``; repeated deliveries are copies.

    Words are shuffled before any are gathered, so a task holds about ``TASK_WORDS`` of them
    however large the table and its files are.
    """
    tasks = words.count() // TASK_WORDS + 1
    return words.repartition(tasks, *WORD_KEY).dropDuplicates(WORD_KEY)


def assign_band(words: DataFrame, bounds: tuple[float, float] = BAND_BOUNDS) -> DataFrame:
    return (distinct_words(words.select(*WORD_KEY, "x0"))
            .select(*WORD_KEY, band_of(F.col("x0"), bounds).alias("band")))


def normalize_words(words: DataFrame) -> DataFrame:
    return (distinct_words(words.select(*WORD_KEY, "text"))
            .select(*WORD_KEY, normalize_text("text").alias("text")))


def mapped_pages(page_map: DataFrame) -> DataFrame:
    """The distinct pages a page map names."""
    return page_map.select(*PAGE_KEY).distinct()


def select_mapped_pages(words: DataFrame, page_map: DataFrame) -> DataFrame:
    """Words of mapped pages, each tagged with its market; other pages are dropped."""
    tags = page_map.select(*PAGE_KEY, "country_code").dropDuplicates(PAGE_KEY)
    return (words.select(*WORD_KEY, "text", "x0", "top")
            .join(tags, PAGE_KEY, "inner")
            .dropDuplicates(WORD_KEY))


def word_struct(bounds: tuple[float, float] = BAND_BOUNDS,
                line_height: float = LINE_HEIGHT) -> Column:
    """A word as it is sorted and joined: struct(line, x0, word_seq, band, text)."""
    return F.struct(line_of(F.col("top"), line_height).alias("line"), F.col("x0"),
                    F.col("word_seq"), band_of(F.col("x0"), bounds).alias("band"),
                    F.col("text"))


def ordered_word_lists(word_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Group rows holding a word struct ``w`` by ``keys`` into a sorted list of distinct words.

    A repeated delivery of a word is an exact copy. ``collect_set`` removes copies already in
    each task's partial aggregate, so a page's buffer holds its distinct words however many
    times the page was delivered; ``array_sort`` then orders them by (line, x0, word_seq).
    NULL structs are skipped, so a key with only NULLs gets an empty list.
    """
    return (word_rows.groupBy(*keys)
            .agg(F.array_sort(F.collect_set("w")).alias("words")))


def page_word_lists(words: DataFrame, bounds: tuple[float, float] = BAND_BOUNDS,
                    line_height: float = LINE_HEIGHT) -> DataFrame:
    """One row per page with words: its distinct words in reading order."""
    rows = words.select(*PAGE_KEY, word_struct(bounds, line_height).alias("w"))
    return ordered_word_lists(rows, PAGE_KEY)


def _join_text(words: Column, band: int | None = None) -> Column:
    chosen = words if band is None else F.filter(words, lambda w: w["band"] == F.lit(band))
    return normalize_text(F.array_join(F.transform(chosen, lambda w: w["text"]), " "))


def page_and_band_texts(word_lists: DataFrame) -> DataFrame:
    """The key columns plus ``page_text, band_1, band_2, band_3`` from ordered word lists."""
    return word_lists.select(
        *[c for c in word_lists.columns if c != "words"],
        _join_text(F.col("words")).alias("page_text"),
        *[_join_text(F.col("words"), b).alias(f"band_{b}") for b in (1, 2, 3)])


def band_texts(words: DataFrame, bounds: tuple[float, float] = BAND_BOUNDS,
               line_height: float = LINE_HEIGHT) -> DataFrame:
    """Three rows (bands 1, 2, 3) per page with words; an empty band has text ''."""
    texts = page_and_band_texts(page_word_lists(words, bounds, line_height))
    return texts.select(*PAGE_KEY, F.inline(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(f"band_{b}").alias("text")) for b in (1, 2, 3)])))


def page_texts(words: DataFrame, line_height: float = LINE_HEIGHT) -> DataFrame:
    lists = page_word_lists(words, line_height=line_height)
    return lists.select(*PAGE_KEY, _join_text(F.col("words")).alias("text"))


def unmapped_and_empty_pages(words: DataFrame, page_map: DataFrame) -> DataFrame:
    """Pages with words but no mapping ('unmapped') and mapped pages without words."""
    with_words = (words.groupBy(*PAGE_KEY)
                  .agg(F.count_distinct("word_seq").alias("n_words")))
    mapped = mapped_pages(page_map).withColumn("mapped", F.lit(True))
    both = with_words.join(mapped, PAGE_KEY, "full_outer")
    return (both.filter(F.col("mapped").isNull() | F.col("n_words").isNull())
            .select(*PAGE_KEY,
                    F.when(F.col("mapped").isNull(), F.lit("unmapped"))
                    .otherwise(F.lit("no_words")).alias("issue"),
                    F.coalesce(F.col("n_words"), F.lit(0)).cast("bigint").alias("n_words")))

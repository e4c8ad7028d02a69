"""Judges URLs by host and path rules, and by a large list of canonical URLs.

Rules come first: the longest that fits decides. All other URLs are looked up in the list. A
blocked Bloom filter holds the listed URLs in blocks of 512 bits, one block per URL; it passes
the URLs that may be listed to an exact hash join, which removes its false positives, so that
only those rows are shuffled.

The filter has ``MOST_BLOCKS`` blocks at most (32 MB). A longer list makes it pass more URLs
to the join, and changes no verdict.

Defined cases: a URL that is null or has no ``://`` has an empty host and path, fits no rule
and is never listed; repeated pages are judged one by one; an empty list blocks nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
BITS_PER_URL = 12
PROBES = 6
MOST_BLOCKS = 1 << 19
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    found = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """Host without ``www.`` or ``m.``, path without closing slash; query and fragment go."""
    host, path = host_and_path(url)
    name = F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"/+$", ""))
    return F.when(host != "", name)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, host and path) for the host or a domain above it."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        own = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(own & path.startswith(slash + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _places(hashed: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Block of a hash, and its bits 0 to 511 within the block."""
    inner = F.xxhash64(hashed)
    return F.pmod(hashed, F.lit(n_blocks)), [F.shiftrightunsigned(inner, 9 * i).bitwiseAND(F.lit(511)) for i in range(PROBES)]


def bloom_filter(hashes: DataFrame) -> np.ndarray:
    """Blocks of eight 64-bit words over all hashes of the one-column table ``hashes``."""
    n = hashes.count()
    n_blocks = min(MOST_BLOCKS, max(1, -(-n * BITS_PER_URL // 512)))
    block, bits = _places(F.col("hash"), n_blocks)
    words = []
    for word in range(8):
        own = [F.when(F.shiftright(bit, 6) == word, F.expr("shiftleft(1L, cast(b AS int))".replace("b", f"bit{i} & 63"))).otherwise(F.lit(0))
               for i, bit in enumerate(F.col(f"bit{i}") for i in range(PROBES))]
        words.append(F.bit_or(reduce(Column.bitwiseOR, own)).alias(f"w{word}"))
    rows = (hashes.select(block.alias("block"), *(b.alias(f"bit{i}") for i, b in enumerate(bits)))
            .groupBy("block").agg(*words).toPandas())
    table = np.zeros((n_blocks, 8), np.int64)
    table[rows["block"]] = rows[[f"w{i}" for i in range(8)]]
    return table


def may_hold(table: np.ndarray, block: pd.Series, bits: pd.DataFrame) -> pd.Series:
    words = table[block]
    found = np.ones(len(words), bool)
    for name in bits:
        bit = bits[name].to_numpy()
        found &= (words[np.arange(len(words)), bit >> 6] >> (bit & 63)) & 1 == 1
    return pd.Series(found)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (page_id, url); ``listed`` has urls to block."""
    spark = pages.sparkSession
    names = listed.select(canonical(F.col("url")).alias("name")).where("name IS NOT NULL").distinct()
    table = bloom_filter(names.select(F.xxhash64("name").alias("hash")))
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def possible(parts: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.Series]:
        for block, bits in parts:
            yield may_hold(shared.value, block, bits)

    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("name"))
    block, bits = _places(F.xxhash64("name"), len(table))
    judged = parsed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "possible", possible(block, F.struct(*(b.alias(f"b{i}") for i, b in enumerate(bits)))))
    open_ = F.col("fit").isNull() & F.col("possible") & F.col("name").isNotNull()
    # Only URLs that may be listed carry a key; all others skip the shuffle of the join.
    looked_up = judged.where(open_).join(names.withColumn("listed", F.lit(True)), "name", "left")
    columns = ["page_id", "host", "path"]
    return (judged.where(~open_).select(*columns, "fit.rule", F.coalesce("fit.verdict", F.lit("allow")).alias("verdict"))
            .unionByName(looked_up.select(*columns, "fit.rule", F.when(F.col("listed"), "block").otherwise("allow").alias("verdict"))))

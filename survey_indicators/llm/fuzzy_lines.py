"""Removes lines that nearly repeat a line seen elsewhere.

Every different line gets ``HASHES`` MinHash values over all its character shingles. ``ROWS`` of them
make a band; of pairs with a Jaccard similarity of just 0.8, one in 38,000 shares none, of more similar
ones fewer. All lines that share a band are compared on all their shingles, except those that are joined
already through others, and similar lines make components, of which the first line (by ``doc_id``, row
and place in the text) stays.

Many alike lines are soon joined and then need no comparison with each other. A band of more than
``PIECE`` lines is cut into pieces that meet two by two, so no link between pieces is lost.

Defined cases: a null text has no lines; lines of white space always stay; a line shorter than a
shingle is one shingle; case and outer white space don't count; rows are told apart by a key of their
own, so of rows that repeat ``doc_id``, text or both, the first keeps its lines, and a null ``doc_id``
comes after all others; an empty table gives an empty result. Other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_indicators.llm.common import read_table, slices, stored
from survey_indicators.llm.components import connected_components

SHINGLE = 9
SIMILARITY = 0.8
HASHES, ROWS = 80, 4
#: Most lines of one group that are compared within one part.
PIECE = 2048
_WHITE = " \t\r\f\v"
_ODD = np.random.default_rng(9).integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def _lines(text: str) -> Column:
    """The lines of a text in lower case, without outer white space."""
    return F.transform(F.split(text, "\n"), lambda line: F.lower(F.trim(line, F.lit(_WHITE))))


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``SHINGLE`` characters of all lines, and where each line's first and last end.

    The hashes between a line's last run and the next line's first belong to no line.
    """
    padded = [line.ljust(SHINGLE, "\0") for line in lines]
    codes = np.frombuffer(("".join(padded) + "\0" * SHINGLE).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    # Runs of 1, 2, 4 and 8 characters make those of twice the length.
    runs, size = codes, 1
    while 2 * size <= SHINGLE:
        runs, size = runs[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + runs[size:], 2 * size
    for at in range(size, SHINGLE):
        runs = runs[:len(codes) - at] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[at:]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    ends = np.cumsum([len(line) for line in padded])
    return runs, np.column_stack([ends - [len(line) for line in padded], ends - SHINGLE + 1])


def sketches(lines: list[str]) -> np.ndarray:
    """``HASHES`` MinHash values of each line."""
    runs, ends = shingle_hashes(lines)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    return np.column_stack([np.minimum.reduceat(short * odd, ends.ravel())[::2] for odd in _ODD])


def bands_of(lines: DataFrame) -> DataFrame:
    """(node, band) for each band of each of the ``lines`` (node, line)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "line", 1 << 19):
            values = sketches(batch.column("line").to_pylist()).astype(np.uint64).reshape(batch.num_rows, -1, ROWS)
            bands = np.broadcast_to(np.arange(values.shape[1], dtype=np.uint64), values.shape[:2])
            for at in range(ROWS):
                bands = (bands ^ bands >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + values[:, :, at]
            node = np.repeat(batch.column("node").to_numpy(), values.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(bands.ravel().view(np.int64))], names=["node", "band"])

    return lines.mapInArrow(run, "node long not null, band long not null")


def candidate_groups(lines: DataFrame) -> DataFrame:
    """(part, node) of the different ``lines`` (node, line) that share a band with another.

    Bands with the same lines make one group. A group of more than ``PIECE`` lines is cut into pieces,
    and each two pieces make a part, so that any two lines of a group meet in one.
    """
    members = bands_of(lines).repartition("band")
    sizes = members.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("group")).where("n > 1")
    met = members.join(sizes, "band").select("group", "n", "node").distinct()
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), pieces).cast("int")
    other = F.explode(F.when(pieces == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), pieces - 1)))
    return (met.select("group", "n", "node", own.alias("own"), other.alias("other"))
            .select(F.xxhash64("group", "n", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "node"))


def links_among(lines: list[str]) -> Iterator[tuple[int, int]]:
    """Places of similar ``lines``: enough pairs to join all that similar pairs join."""
    sets = [{line[at:at + SHINGLE] for at in range(max(1, len(line) - SHINGLE + 1))} for line in lines]
    group = list(range(len(lines)))
    for j, own in enumerate(sets):
        for i in range(j):
            # Lines that are joined already need no comparison.
            if group[i] != group[j] and min(len(own), len(sets[i])) >= SIMILARITY * max(len(own), len(sets[i])) - 1e-9:
                common = len(own & sets[i])
                if common >= SIMILARITY * (len(own) + len(sets[i]) - common) - 1e-9:
                    old, new = group[j], group[i]
                    group[:j + 1] = [new if x == old else x for x in group[:j + 1]]
                    yield i, j


def similar_links(lines: DataFrame) -> DataFrame:
    """Pairs (a, b) of similar ``lines`` (node, line) that join all lines which similar pairs join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((part, node, line) for batch in batches for part, node, line in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[int, int]] = []
        for _, part in groupby(rows, itemgetter(0)):
            _, nodes, texts = zip(*part)
            found += [(nodes[i], nodes[j]) for i, j in links_among(list(texts))]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    met = candidate_groups(lines).join(lines, "node").select("part", "node", "line")
    return met.repartition("part").sortWithinPartitions("part", "node").mapInArrow(run, "a long, b long")


def line_groups(lines: DataFrame) -> DataFrame:
    """(node, component) of the different ``lines`` (node, line) that are similar to another."""
    return connected_components(similar_links(lines))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """row, doc_id, place and kept_doc_id of each line that repeats or nearly repeats an earlier one.

    ``documents`` has row, a key of its own for each row, doc_id and text.
    """
    lines = documents.select("row", "doc_id", F.posexplode(_lines("text")).alias("place", "line")).where("line != ''")
    lines = lines.withColumn("node", F.xxhash64("line"))
    different = lines.groupBy("node").agg(F.min("line").alias("line"))
    groups = line_groups(different)
    named = lines.select("row", "doc_id", "place", "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "place")
    first = named.groupBy("group").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (named.join(first, "group").where((F.col("row") != F.col("first.row")) | (F.col("place") != F.col("first.place")))
            .select("row", "doc_id", "place", F.col("first.doc_id").alias("kept_doc_id")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the repeated lines, and ``n_removed``, how many each one lost."""
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("own")), "keyed-documents")
    gone = repeated_lines(rows.select("row", "own.doc_id", "own.text")).groupBy("row").agg(F.collect_set("place").alias("gone"))
    kept = F.filter(F.split("own.text", "\n"), lambda _, at: ~F.array_contains("gone", at))
    text = F.when(F.col("gone").isNull(), F.col("own.text")).otherwise(F.concat_ws("\n", kept))
    return rows.join(gone, "row", "left").select(
        *(text.alias(c) if c == "text" else F.col("own")[c].alias(c) for c in documents.columns),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))


def fuzzy_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of all ``documents`` that others hold already."""
    documents = read_table(spark, base_dir, "documents").withColumn("row", F.monotonically_increasing_id())
    return repeated_lines(documents).select("doc_id", "place", "kept_doc_id")

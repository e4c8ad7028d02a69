"""Groups of documents whose SimHash fingerprints differ in few bits, found without misses.

A fingerprint's 64 bits are split into parts. By the generalised pigeonhole principle, two
fingerprints within ``distance`` bits agree in at least one part up to that part's threshold,
if the thresholds add up to ``distance`` - parts + 1. ``plan_probes`` puts correlated bits
into the same part and shares the thresholds out by dynamic programming, so that the expected
number of rows and comparisons is least. Fingerprints that meet in a part are compared on all
bits, and the links between them are joined to components.

A sample of ``PLAN_SAMPLE`` fingerprints only steers the cost; every plan finds all links.

Defined cases: a text without words, or a null one, has fingerprint zero and is linked like
any other; a shorter text than a shingle is one shingle; repeated rows share a fingerprint and
a component; rows without a ``doc_id`` link others like any row, and a group of none but those has a
null id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_indicators.llm.common import as_bytes, read_table, slices, stored
from survey_indicators.llm.components import connected_components

SHINGLE = 3
DISTANCE = 3
SEED = 42
PLAN_SAMPLE = 2048
#: Fingerprints that are compared with each other at a time. Larger groups are cut into
#: pieces, and every two pieces meet in a task of their own.
PIECE = 2048
#: Cost of a shuffled row, in comparisons of two fingerprints.
ROW_COST = 300


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends][:max(1, len(words) - shingle + 1)]
    hashes = [xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts, ends[shingle - 1:] or [ends[-1]])]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at:at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(t, shingle) for t in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fp long")


def _parts(sample: np.ndarray, count: int) -> list[list[int]]:
    """Bits in ``count`` parts of like size, correlated bits together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(0)
    spread = np.sqrt((bits ** 2).sum(0)) + 1e-9
    like = np.abs(bits.T @ bits) / spread[:, None] / spread
    free, parts = set(range(64)), []
    for left in range(count, 0, -1):
        part = [min(free)]
        free.remove(part[0])
        for _ in range((len(free) + 1) // left - 1):
            part.append(max(sorted(free), key=lambda b: like[b, part].sum()))
            free.remove(part[-1])
        parts.append(part)
    return parts


def _mask(bits: list[int]) -> int:
    return sum(1 << b for b in bits)


def plan_probes(sample: np.ndarray, total: int, distance: int = DISTANCE) -> list[int]:
    """Bit masks under which two fingerprints within ``distance`` agree at least once.

    ``sample`` has some of the ``total`` different fingerprints, as unsigned 64-bit integers.
    """
    best = None
    first, second = np.triu_indices(len(sample), 1)
    differ = sample[first] ^ sample[second]
    pairs = total * (total - 1) / 2
    for count in range(1, distance + 2):
        parts = _parts(sample, count)
        need = distance - count + 1
        # options[sum of thresholds] = cost and thresholds; -1 leaves a part out.
        options = {0: (0.0, ())}
        for part in parts:
            apart = np.bitwise_count(differ & np.uint64(_mask(part)))
            # Half a pair stands for a distance that the sample doesn't show.
            share = [(np.count_nonzero(apart <= t) + 0.5 * 2.0 ** -len(part)) / max(1, len(differ)) for t in range(distance + 1)]
            cost = {-1: 0.0} | {t: comb(len(part), t) * ROW_COST * total + (share[t] + (t + 1) * 2.0 ** -len(part)) * pairs
                                for t in range(distance + 1) if comb(len(part), t) <= 1000}
            grown: dict = {}
            for so_far, (spent, chosen) in options.items():
                for t, more in cost.items():
                    now = (spent + more, (*chosen, t))
                    if so_far + t not in grown or now < grown[so_far + t]:
                        grown[so_far + t] = now
            options = grown
        if need in options and (best is None or options[need][0] < best[0]):
            best = (options[need][0], parts, options[need][1])
    masks = []
    for part, threshold in zip(*best[1:]):
        if threshold >= 0:
            masks += [_mask([b for b in part if b not in gone]) for gone in combinations(part, threshold)]
    return masks


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least position that each of ``n`` positions is linked to."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def links_within(group: np.ndarray, fp: np.ndarray, distance: int) -> np.ndarray:
    """Per row of sorted groups, the first row that it is linked to within its group."""
    n, a, b, size = len(group), [np.arange(0)], [np.arange(0)], 0
    at, lag = np.arange(n), 0
    while len(at):
        lag += 1
        at = at[at + lag < n]
        at = at[group[at] == group[at + lag]]
        near = at[np.bitwise_count(fp[at] ^ fp[at + lag]) <= distance]
        a.append(near)
        b.append(near + lag)
        size += len(near)
        if size > 1 << 21:
            least = _forest(n, np.concatenate(a), np.concatenate(b))
            a, b, size = [np.arange(n)], [least], 0
    return _forest(n, np.concatenate(a), np.concatenate(b))


def near_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance``; ``distinct`` has fp, node."""
    some = distinct.select("fp").orderBy(F.xxhash64("fp")).limit(PLAN_SAMPLE).toPandas()["fp"].to_numpy(np.int64)
    if len(some) < 2:
        return distinct.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    masks = plan_probes(some.view(np.uint64), distinct.count(), distance)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64))))) for i, m in enumerate(masks)))
    probes = distinct.select("fp", "node", F.explode(keys).alias("key"))
    shared = probes.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("fp"), pieces).cast("int")
    met = (probes.join(shared, "key").select("fp", "node", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("other"))
           .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "fp", "node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, np.vstack([c.to_numpy() for c in batch.columns])])
            # The last group may go on in the next batch.
            whole = np.searchsorted(held[0], held[0][-1])
            yield from links(held[:, :whole])
            held = held[:, whole:]
        yield from links(held)

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1]:
            least = links_within(rows[0], rows[1].view(np.uint64), distance)
            moved = np.flatnonzero(least != np.arange(len(least)))
            yield pa.RecordBatch.from_arrays([pa.array(rows[2][moved]), pa.array(rows[2][least[moved]])], names=["a", "b"])

    return met.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def near_groups(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fp and component_id (the least doc_id of the group) of every document."""
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    # Fingerprints are linked by themselves, as some may belong only to rows without a doc_id.
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least"), F.col("fp").alias("node")), "distinct-fingerprints")
    groups = stored(connected_components(near_links(distinct, distance)), "fingerprint-groups")
    grouped = distinct.join(groups, "node")
    # A group's least doc_id may belong to any of its fingerprints; those without a link have their own.
    least = grouped.groupBy("component").agg(F.min("least").alias("group_least"))
    named = (distinct.join(groups.join(least, "component").select("node", F.lit(True).alias("grouped"), "group_least"), "node", "left")
             .select("fp", F.when(F.col("grouped"), F.col("group_least")).otherwise(F.col("least")).alias("component_id")))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """One row of each group of ``documents``, with all its columns.

    It is the one with the least ``doc_id``. Rows are told apart by a key of their own: of rows
    that repeat text and ``doc_id`` one stays, and a null ``doc_id`` comes after all others.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("own")), "keyed-documents")
    groups = near_groups(rows.select(F.col("row").alias("doc_id"), "own.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = rows.select("row", "own.doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("own.*")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of all ``documents``."""
    groups = near_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

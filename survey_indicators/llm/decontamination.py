"""Finds documents that repeat benchmark items, up to a share of edited words.

Every run of a document's words that is about as long as an item is a window. The CGK random walk
turns a window into a longer sequence: at each step it writes the word it stands on, and a
random bit drawn for that step and word decides whether it moves on. Two windows that few edits
tell apart soon walk in step again, so edit distance becomes Hamming distance. Locality
sensitive hashing samples positions of the walks; a window that agrees with an item on one
sample is compared with it by exact edit distance. ``Index`` adds walks until edited copies of
the items are found at the target recall. Items whose copies ``MOST_WALKS`` walks still miss are
compared with every window instead.

Before it walks, a window needs enough pairs of neighbouring words that some item holds. No
window within reach of an item fails this, as one edit changes two of the item's pairs at most.

Defined cases: a null or empty text holds no item; an item without words is in no text; items
under ``LEAST_WORDS`` words allow no edit and are found by exact match; repeated documents are reported one by one; without
documents or items the result is empty. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_indicators.llm.common import WordNumbers, as_bytes, kept_rows, read_table, slices

#: Edits allowed, as a share of the item's words.
EDITS = 0.2
LEAST_WORDS = 5
RECALL = 0.98
#: Positions in a sample, samples per walk, and steps of a walk per word.
SAMPLED, SAMPLES, STEPS = 4, 12, 3
MOST_WALKS = 16
#: Items that a task holds. A larger benchmark takes several passes over the documents.
ITEMS_PER_PASS = 20_000
PAIR_BITS = 22
#: Items share windows up to this many times the length of the shortest of them.
LIKE_LENGTH = 1.25
# An odd factor and its inverse modulo 2 ** 64, for numbers of runs of words.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_HITS = "doc_id long, item_id long, edits int, first_word int"


def edit_distance(item: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits between ``item`` and any run of words of each region, and where it ends."""
    columns = np.arange(regions.shape[1] + 1)
    row = np.zeros((len(regions), regions.shape[1] + 1), np.int32)
    for word in item:
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (regions != word))
        row = np.minimum.accumulate(new - columns, axis=1) + columns
    return row.min(1), row.argmin(1)


class _Numbers(dict):
    """Words by number; 0 for a word that no item holds."""

    def __call__(self, word: str) -> int:
        return self.get(word, 0)


class Index:
    """Benchmark items, hashed for search."""

    def __init__(self, items: list[tuple[int, str]], seed: int = 11):
        texts = [(item, WordNumbers.WORD.findall((text or "").lower())) for item, text in items]
        self.number = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for _, words in texts for w in words))}
        self.numbers = WordNumbers(_Numbers(self.number))
        #: Short items by length, and of each length by words.
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for item, words in texts:
            if 0 < len(words) < LEAST_WORDS:
                self.short.setdefault(len(words), {}).setdefault(tuple(self.number[w] for w in words), []).append(item)
        texts = [(item, words) for item, words in texts if len(words) >= LEAST_WORDS]
        self.ids = [item for item, _ in texts]
        self.items = [np.array([self.number[w] for w in words], np.int32) for _, words in texts]
        self.longest = max(map(len, self.items), default=0)
        # Items of like length share their windows, which are as long as the shortest of them.
        self.by_length: dict[int, list[int]] = {}
        length = 0
        for i in sorted(range(len(self.items)), key=lambda i: len(self.items[i])):
            length = length if len(self.items[i]) < LIKE_LENGTH * length else len(self.items[i])
            self.by_length.setdefault(length, []).append(i)
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        for item in self.items:
            self.pairs[self._pair(item)] = True
        self.random, self.walks, self.tables = np.random.default_rng(seed), [], {}
        edited = [self._edited(item) for item in self.items for _ in range(max(1, 400 // len(self.items)))]
        source = np.repeat(np.arange(len(self.items)), max(1, 400 // max(1, len(self.items))))
        found = np.zeros(len(edited), bool)
        while self.items and len(self.walks) < MOST_WALKS and found.mean() < RECALL:
            self._add_walk()
            for length, group in self.by_length.items():
                rows = np.flatnonzero(np.isin(source, group))
                windows = np.array([edited[r][:length] for r in rows])
                row, item = self.lookup(windows.ravel(), np.arange(len(rows)) * length, length, len(self.walks) - 1)
                found[rows[row[source[rows[row]] == item]]] = True
        #: Items that are compared with every window, as the walks don't find all their edited copies.
        self.missed = set(source[~found].tolist()) if len(found) and found.mean() < RECALL else set()
        self.recall = 1.0 if self.missed or not len(found) else float(found.mean())

    @staticmethod
    def _pair(words: np.ndarray) -> np.ndarray:
        """A number below ``2 ** PAIR_BITS`` for each word and the next."""
        return (words[:-1].astype(np.uint32) * np.uint32(2654435761) + words[1:].astype(np.uint32) * np.uint32(40503)) >> np.uint32(32 - PAIR_BITS)

    def _edited(self, item: np.ndarray) -> np.ndarray:
        """A copy with as many random edits as allowed, filled up to the item's length."""
        words = item.tolist()
        for _ in range(int(EDITS * len(item))):
            at = int(self.random.integers(len(words)))
            end, new = ((at + 1, [0]), (at, [0]), (at + 1, []))[self.random.integers(3)]
            words[at:end] = new
        return np.array(words + [0] * len(item), np.int32)

    def _add_walk(self) -> None:
        moves = self.random.integers(0, 2, (STEPS * self.longest, len(self.number) + 1), np.uint8)
        weights = self.random.integers(1, 1 << 62, (SAMPLES, SAMPLED), np.int64) | 1
        self.walks.append((moves, weights, self.random.random((SAMPLES, SAMPLED))))
        for length, group in self.by_length.items():
            keys = self._keys(np.concatenate([self.items[i][:length] for i in group]), np.arange(len(group)) * length, length, -1)
            flat, item = keys.ravel(), np.tile(group, SAMPLES)
            order = np.argsort(flat, kind="stable")
            self.tables[length, len(self.walks) - 1] = flat[order], item[order]

    def _keys(self, words: np.ndarray, starts: np.ndarray, length: int, walk: int) -> np.ndarray:
        """A key per sample (row) and window (column)."""
        moves, weights, places = self.walks[walk]
        steps = (places * STEPS * length).astype(int)
        keys = np.repeat(np.arange(SAMPLES)[:, None], len(starts), 1)
        at, ends = starts.copy(), starts + length
        for step in range(steps.max() + 1):
            word = np.where(at < ends, words[np.minimum(at, len(words) - 1)], 0)
            for sample, place in zip(*np.nonzero(steps == step)):
                keys[sample] += (word + 1) * weights[sample, place]
            at += moves[step, word]
        return keys

    def lookup(self, words: np.ndarray, starts: np.ndarray, length: int, walk: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window of ``length`` words and an item that agree on a sample."""
        known, item = self.tables[length, walk]
        keys = self._keys(words, starts, length, walk)
        first, last = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
        sample, window = np.nonzero(last > first)
        n = (last - first)[sample, window]
        at = np.repeat(first[sample, window], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(window, n), item[at]

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, edits, first word) of the best place of each item in each text."""
        if not self.items and not self.short:
            return
        gap = 2 * max(self.longest, LEAST_WORDS)
        codes, starts, size = [], [], gap
        for text in texts:
            found = self.numbers(text)
            codes += (np.zeros(gap, np.int32), found)
            starts.append(size)
            size += len(found) + gap
        words = np.concatenate([*codes, np.zeros(2 * gap, np.int32)])
        begins, best, exact = np.array(starts), {}, {}
        known = self.pairs[self._pair(words)] & (words[:-1] > 0) & (words[1:] > 0)
        known = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        # Prefix sums that give every run of words a number, whatever its place.
        power = np.cumprod(np.full(len(words), _FACTOR, np.uint64))
        back = np.cumprod(np.full(len(words), _INVERSE, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((words + 1).astype(np.uint64) * power)])
        for length, items in self.short.items():
            weights = np.cumprod(np.full(length, _FACTOR, np.uint64)) * np.uint64(_INVERSE)
            sought = [int(((np.array(item, np.uint64) + np.uint64(1)) * weights).sum()) for item in items]
            for at in np.flatnonzero(np.isin((sums[length:] - sums[:-length]) * back[:len(sums) - length], np.array(sought, np.uint64))).tolist():
                text = int(np.searchsorted(begins, at, "right")) - 1
                for item in items.get(tuple(words[at:at + length].tolist()), ()):
                    exact.setdefault((text, item), int(at - begins[text]))
        for (text, item), first in exact.items():
            yield text, item, 0, first
        for length, group in self.by_length.items():
            edits = int(EDITS * len(self.items[group[-1]]))
            windows = np.flatnonzero(known[length - 1:] - known[:1 - length] >= length - 1 - 2 * edits)
            if not len(windows):
                continue
            # Windows of equal words, as in texts that repeat themselves, walk once.
            _, once, same = np.unique((sums[windows + length] - sums[windows]) * back[windows], return_index=True, return_inverse=True)
            met = [self.lookup(words, windows[once], length, walk) for walk in range(len(self.walks))]
            met += [(np.arange(len(once)), np.full(len(once), item)) for item in self.missed.intersection(group)]
            met = np.unique(np.hstack([np.vstack(m) for m in met]), axis=1)
            if not met.size:
                continue
            order = np.argsort(same, kind="stable")
            n = np.bincount(same)[met[0]]
            at = np.repeat(np.searchsorted(same[order], met[0]), n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            item = np.repeat(met[1], n)
            # Neighbouring windows share one comparison.
            place = windows[order[at]] // (edits + 1)
            for i in np.unique(item):
                places = np.unique(place[item == i]) * (edits + 1)
                for some in np.array_split(places, len(places) // 4096 + 1):
                    first, last = some - edits, some + len(self.items[i]) + 2 * edits + 1
                    _, once, same = np.unique((sums[last] - sums[first]) * back[first], return_index=True, return_inverse=True)
                    region = first[once, None] + np.arange(last[0] - first[0])
                    distance, end = (x[same] for x in edit_distance(self.items[i], words[region]))
                    for k in np.flatnonzero(distance <= int(EDITS * len(self.items[i]))):
                        stop = some[k] - edits + end[k]
                        text = int(np.searchsorted(begins, stop - 1, "right")) - 1
                        hit = (int(distance[k]), max(0, int(stop - len(self.items[i]) - begins[text])))
                        best[text, i] = min(best.get((text, i), hit), hit)
        for (text, i), (edits, first) in sorted(best.items()):
            yield text, self.ids[i], edits, first


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark (item_id, text) in parts that a task can hold."""
    rows = ((r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").toLocalIterator())
    while items := list(islice(rows, ITEMS_PER_PASS)):
        yield benchmark.sparkSession.sparkContext.broadcast(Index(items))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row per document (doc_id, text) and item that it repeats, with the edits between them."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hits = documents.sparkSession.createDataFrame([], _HITS)
    for index in _indexes(benchmark):

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 12 << 20):
                found = list(index.value.search(as_bytes(batch.column("text"))))
                if found:
                    text, items, edits, first = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(text)), pa.array(items, pa.int64()), pa.array(edits, pa.int32()),
                         pa.array(first, pa.int32())], names=["doc_id", "item_id", "edits", "first_word"])

        hits = hits.unionByName(documents.mapInArrow(run, _HITS))
    return hits


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` that repeat no item, with all their columns."""
    for index in _indexes(benchmark):

        def keep(texts: list[bytes], index=index) -> np.ndarray:
            clean = np.ones(len(texts), bool)
            for text, *_ in index.value.search(texts):
                clean[text] = False
            return clean

        documents = kept_rows(documents, keep)
    return documents


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The items of ``benchmark`` that each of the ``documents`` repeats."""
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))

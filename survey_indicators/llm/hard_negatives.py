"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are inner products of vectors whose components are whole numbers. Every row's norm and its
angles to ``REFERENCES`` reference directions are stored. By the triangle inequality on the sphere,
the angle between two rows lies between the difference and the sum of their angles to a reference,
which bounds their score. Rows are kept in blocks of like direction; a block meets an anchor only if
its bounds, widened for rounding, overlap the scores that the anchor still looks for.

Anchors are taken in passes of ``ANCHORS_PER_PASS``, so what a task or the driver holds doesn't grow
with the table. The first search of a pass finds each anchor's best rows of the same label, the
second one the best rows of other labels below each of these.

Defined cases: rows without id, label or vector, or with a null or non-finite component, take no
part; of rows that repeat an id, the one with the least label and vector counts; a vector shorter than
another is filled up with zeros; a zero vector scores 0 with all; equal scores are ordered by id; a
score beyond 64 bits stops the run; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_indicators.llm.common import stored
from survey_indicators.session import work_dir

SCALE = 256
REFERENCES = 16
#: Rows of a block, and rows that a task sorts by direction before it cuts them into blocks.
BLOCK_ROWS, SORTED_ROWS = 512, 1 << 16
#: Anchors of a pass, and anchors that meet a block at a time.
ANCHORS_PER_PASS, ANCHORS_AT_ONCE = 20_000, 2048
NONE = np.iinfo(np.int64).min

_ROWS = "n int, anchors boolean, ids binary, labels binary, vectors binary, norms binary, angles binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


@dataclass
class Rows:
    """Rows as arrays; vectors hold whole numbers, angles a column per reference."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def take(self, at) -> "Rows":
        return Rows(*(x[at] for x in vars(self).values()))

    @classmethod
    def joined(cls, parts: list["Rows"]) -> "Rows":
        width = max(p.vectors.shape[1] for p in parts)
        vectors = [np.pad(p.vectors, ((0, 0), (0, width - p.vectors.shape[1]))) for p in parts]
        return cls(*(np.concatenate(vectors if name == "vectors" else [getattr(p, name) for p in parts]) for name in vars(parts[0])))

    def row(self, anchors: bool) -> dict:
        return {"n": len(self.ids), "anchors": anchors} | {name: x.astype(x.dtype.newbyteorder("<")).tobytes() for name, x in vars(self).items()}

    @classmethod
    def of(cls, row: dict) -> "Rows":
        n, kinds = row["n"], {"ids": "<i8", "labels": "<i8", "vectors": "<f8", "norms": "<f8", "angles": "<f8"}
        parts = {name: np.frombuffer(row[name], kind) for name, kind in kinds.items()}
        return cls(**{name: x.reshape(n, -1) if name in ("vectors", "angles") else x for name, x in parts.items()})


def _products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """All inner products of two sets of whole-number vectors, exactly; none is above ``largest``."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if largest < 1 << 53:
        kind = np.float32 if largest < 1 << 24 else np.float64
        return a.astype(kind) @ b.astype(kind).T
    whole = np.vectorize(int, otypes=[object])
    return (whole(a) @ whole(b).T).astype(np.int64)


def _vectors(column: pa.Array) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * out)


def stored_rows(table: DataFrame, is_anchor: Column) -> DataFrame:
    """The rows that take part, in blocks of like direction; anchors are there once more in blocks of their own.

    ``table`` has vec_id, label and embedding. The reference directions are the vectors of a few rows.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (table.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False))))
    some = [np.array(r["embedding"]) for r in rows.orderBy(F.xxhash64("id"), "id").select("embedding").limit(REFERENCES).collect()]
    some = [x / np.linalg.norm(x) for x in some if np.linalg.norm(x) > 0]
    references = np.zeros((len(some), max(map(len, some), default=0)))
    for i, x in enumerate(some):
        references[i, :len(x)] = x
    once = rows.groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("id", "row.*").withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, anchors = [], 0, []

        def blocks(parts: list[Rows], are_anchors: bool) -> Iterator[pa.RecordBatch]:
            rows = Rows.joined(parts)
            near = rows.angles.argmin(1) if rows.angles.shape[1] else np.zeros(len(rows.ids))
            rows = rows.take(np.lexsort((rows.ids, rows.angles.min(1, initial=np.pi), near)))
            for at in range(0, len(rows.ids), BLOCK_ROWS):
                yield pa.RecordBatch.from_pylist([rows.take(slice(at, at + BLOCK_ROWS)).row(are_anchors)], _arrow_rows())

        for batch in batches:
            vectors = _vectors(batch.column("embedding"))
            norms, width = np.linalg.norm(vectors, axis=1), min(vectors.shape[1], references.shape[1])
            cosines = vectors[:, :width] @ references[:, :width].T / np.maximum(norms, 1)[:, None]
            part = Rows(batch.column("id").to_numpy(), batch.column("label").to_numpy(), vectors, norms, np.arccos(np.clip(cosines, -1, 1)))
            chosen = np.flatnonzero(batch.column("anchor").to_numpy(zero_copy_only=False))
            if len(chosen):
                anchors.append(part.take(chosen))
            held.append(part)
            size += len(part.ids)
            if size >= SORTED_ROWS:
                yield from blocks(held, False)
                held, size = [], 0
            if sum(len(x.ids) for x in anchors) >= BLOCK_ROWS:
                yield from blocks(anchors, True)
                anchors = []
        if held:
            yield from blocks(held, False)
        if anchors:
            yield from blocks(anchors, True)

    return stored(once.mapInArrow(pack, _ROWS), "vector-blocks")


def _arrow_rows() -> pa.Schema:
    return pa.schema([("n", pa.int32()), ("anchors", pa.bool_()), *((name, pa.binary()) for name in ("ids", "labels", "vectors", "norms", "angles"))])


class Best:
    """The ``most`` highest scores of each of ``n`` lists, ties by the smaller id."""

    def __init__(self, n: int, most: int):
        self.scores = np.full((n, most), NONE)
        self.ids = np.full((n, most), np.iinfo(np.int64).max)

    def admits(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        last, last_id = self.scores[lists, -1], self.ids[lists, -1]
        return (scores > last) | (scores == last) & (ids < last_id)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        most, touched = self.scores.shape[1], np.unique(lists)
        lists = np.concatenate([np.repeat(touched, most), lists])
        scores, ids = np.concatenate([self.scores[touched].ravel(), scores]), np.concatenate([self.ids[touched].ravel(), ids])
        # ``~`` turns the order round without overflow.
        order = np.lexsort((ids, ~scores, lists))
        lists = lists[order]
        place = np.arange(len(lists)) - np.searchsorted(lists, lists)
        kept = place < most
        self.scores[lists[kept], place[kept]] = scores[order[kept]]
        self.ids[lists[kept], place[kept]] = ids[order[kept]]


def score_bounds(anchors: Rows, block: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that any row of ``block`` can have with each anchor."""
    low, high = block.angles.min(0), block.angles.max(0)
    least = np.maximum(anchors.angles - high, low - anchors.angles).max(1, initial=0)
    # The sum of two angles, or what it leaves of a whole turn, whichever is less.
    first, last = anchors.angles + low, anchors.angles + high
    most = np.where(last < np.pi, last, np.where(first > np.pi, 2 * np.pi - first, np.pi)).min(1, initial=np.pi)
    norms = anchors.norms[:, None] * [block.norms.min(), block.norms.max()]
    spare = 1 + 1e-6 * norms[:, 1]
    return (np.cos(most)[:, None] * norms).min(1) - spare, (np.cos(least)[:, None] * norms).max(1) + spare


@dataclass
class Search:
    """Anchors, and how far their lists go: ``most`` positives, and for each of these ``most`` negatives.

    A negative scores at least ``least_percent`` of its positive, and no more than it.
    """

    anchors: Rows
    most: int
    least_percent: int
    positives: Best | None = None

    def floors(self) -> np.ndarray:
        """The least score of a negative of each positive; above every score where there is no positive."""
        scores, spare = self.positives.scores, 100 - self.least_percent
        floors = scores - (scores // 100 * spare + scores % 100 * spare // 100)
        return np.where((scores == NONE) | (scores < 0), np.iinfo(np.int64).max, floors)

    def run(self, blocks: Iterator[Rows]) -> Best:
        """The best positives, or the best negatives if the positives are known, within ``blocks``."""
        anchors, seek_positives = self.anchors, self.positives is None
        best = Best(len(anchors.ids) * (1 if seek_positives else self.most), self.most)
        floors = None if seek_positives else self.floors()
        for block in blocks:
            lower, upper = score_bounds(anchors, block)
            # What each anchor still looks for.
            if seek_positives:
                floor, roof = best.scores[:, -1], np.full(len(lower), np.iinfo(np.int64).max)
            else:
                floor = np.maximum(floors, best.scores[:, -1].reshape(floors.shape)).min(1)
                roof = self.positives.scores.max(1)
            meet = np.flatnonzero((upper >= floor) & (lower <= roof) & (floor <= roof))
            for at in range(0, len(meet), ANCHORS_AT_ONCE):
                some = meet[at:at + ANCHORS_AT_ONCE]
                scores = _products(anchors.vectors[some], block.vectors, anchors.norms[some].max() * block.norms.max() + 1)
                same = anchors.labels[some, None] == block.labels
                fits = (scores >= floor[some, None].astype(scores.dtype)) & (same if seek_positives else ~same & (scores <= roof[some, None].astype(scores.dtype)))
                row, column = np.nonzero(fits)
                lists, ids, found = some[row], block.ids[column], scores[row, column].astype(np.int64)
                if seek_positives:
                    kept = (ids != anchors.ids[lists]) & best.admits(lists, found, ids)
                    best.add(lists[kept], found[kept], ids[kept])
                    continue
                for place in range(self.most):
                    own = lists * self.most + place
                    kept = (found >= floors[lists, place]) & (found <= self.positives.scores[lists, place]) & best.admits(own, found, ids)
                    best.add(own[kept], found[kept], ids[kept])
        return best


def _passes(blocks: DataFrame) -> Iterator[Rows]:
    """The anchors, as many at a time as a pass takes."""
    held: list[Rows] = []
    for row in blocks.where("anchors").toLocalIterator():
        held.append(Rows.of(row.asDict()))
        if sum(len(x.ids) for x in held) > ANCHORS_PER_PASS - BLOCK_ROWS:
            yield Rows.joined(held)
            held = []
    if held:
        yield Rows.joined(held)


def _search(blocks: DataFrame, search: Search) -> DataFrame:
    """The best rows that each task finds for each list of ``search``."""
    shared = blocks.sparkSession.sparkContext.broadcast(search)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        best = search.run(Rows.of(row) for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())
        lists, place = np.nonzero(best.scores != NONE)
        anchor, nothing = lists, pa.nulls(len(lists), pa.int64())
        positive = [nothing, nothing]
        if search.positives:
            anchor, of = np.divmod(lists, search.most)
            positive = [pa.array(search.positives.ids[anchor, of]), pa.array(search.positives.scores[anchor, of])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(search.anchors.ids[anchor]), *positive, pa.array(best.ids[lists, place]), pa.array(best.scores[lists, place])],
            names=["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    ranks = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    found = blocks.where("not anchors").mapInArrow(run, _FOUND)
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= search.most)


def hard_negatives(table: DataFrame, is_anchor: Column, most: int = 5, least_percent: int = 80) -> DataFrame:
    """Up to ``most`` hard negatives of each anchor's ``most`` best positives.

    ``is_anchor`` is a condition on ``id``. A row has anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.
    """
    spark = table.sparkSession
    blocks, path = stored_rows(table, is_anchor), work_dir(spark, "hard-negatives")
    columns = [F.col("anchor_id"), F.col("positive_id"), F.col("rank"), F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    kind = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], kind).write.parquet(path)
    for anchors in _passes(blocks):
        search = Search(anchors, most, least_percent)
        # As many rows as the pass has anchors, times ``most``.
        found = _search(blocks, search).select("anchor_id", "other_id", "score").toArrow()
        order = np.argsort(anchors.ids)
        search.positives = Best(len(anchors.ids), most)
        if found.num_rows:
            owner = order[np.searchsorted(anchors.ids[order], found["anchor_id"].to_numpy())]
            search.positives.add(owner, found["score"].to_numpy(), found["other_id"].to_numpy())
        _search(blocks, search).select(*columns).write.mode("append").parquet(path)
    return spark.read.schema(kind).parquet(path)

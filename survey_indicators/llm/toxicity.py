"""Toxicity scores from a factorization machine over hashed terms.

The model adds a weight for each term that a text holds, and for each pair of terms the inner
product of their factors. So it learns that two terms together mean more, or less, than their
weights say. ``train`` fits it in NumPy on ``TRAIN_DOCUMENTS`` labelled documents at most;
``score`` applies it to every whole text.

Terms are lower-case words and the first ``STEM`` letters of longer words, hashed to ``2 **
HASH_BITS`` numbers. Of these the model keeps the ones that the label depends on, by themselves or
together with another one: with labels that mean exactly one of two terms, neither tells anything alone.

Defined cases: a null or empty text scores like one without any known term; rows without a
label are not learned from; without both labels the share of toxic rows is everyone's score;
repeated rows are scored one by one; other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_indicators.llm.common import as_bytes, kept_rows, read_table, slices

TRAIN_DOCUMENTS = 20_000
HASH_BITS = 20
STEM = 5
FACTORS = 8
#: Toxic rows are fewer; each counts this many times in the fit.
TOXIC_WEIGHT = 4
#: A term is kept if at least so many documents hold it and its chi-squared value is so high.
LEAST_DOCUMENTS, LEAST_CHI2, MOST_TERMS = 4, 12.0, 4096
#: So many of the most frequent terms are also tried in pairs. A pair counts if the label's share in each
#: of its four cells, of at least so many documents, departs this much (chi-squared) from a sum of two effects.
PAIR_TERMS, LEAST_CELL, LEAST_INTERACTION = 1024, 10, 50.0
REMEMBERED_WORDS = 500_000
_TERM = re.compile(r"\w+")


@dataclass(frozen=True)
class Model:
    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, known: list[int]) -> float:
        v = self.factors[known]
        pairs = 0.5 * (v.sum(0) ** 2 - (v ** 2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[known].sum() + pairs, -30, 30))))


def hashed(word: str) -> tuple[int, ...]:
    own = zlib.crc32(word.encode()) >> 32 - HASH_BITS
    return (own,) if len(word) <= STEM else (own, zlib.crc32(f"{word[:STEM]}*".encode()) >> 32 - HASH_BITS)


class Terms:
    """Finds the terms of texts; remembers each word's numbers, renamed by ``known`` if given."""

    def __init__(self, known: dict[int, int] | None = None):
        self.known, self.of = known, {}

    def __call__(self, text: str) -> list[int]:
        words = set(_TERM.findall(text.lower()))
        if len(self.of) > REMEMBERED_WORDS:
            self.of.clear()
        for word in words.difference(self.of):
            terms = hashed(word)
            self.of[word] = terms if self.known is None else tuple(self.known[t] for t in terms if t in self.known)
        return sorted(set().union(*map(self.of.__getitem__, words)))


def term_lists(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in slices(batches, "text"):
            lists = [np.array(terms(t.decode("utf-8", "replace")), "<i4").tobytes() for t in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(lists, pa.binary())], names=["toxic", "terms"])

    return documents.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(run, "toxic int, terms binary")


def interactions(labels: np.ndarray, lists: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    """For each of ``terms``, how strongly its effect on the label depends on another one of them."""
    number = np.full(1 << HASH_BITS, -1)
    number[terms] = np.arange(len(terms))
    both, toxic_both = np.zeros((2, len(terms), len(terms)))
    for at in range(0, len(lists), 2048):
        part = lists[at:at + 2048]
        held = np.zeros((len(part), len(terms)), np.float32)
        for row, found in zip(held, part):
            own = number[found]
            row[own[own >= 0]] = 1
        both += held.T @ held
        toxic_both += held.T @ (held * labels[at:at + 2048, None].astype(np.float32))

    def cells(pairs: np.ndarray, whole: float) -> np.ndarray:
        """Documents with both terms, only one, only the other, and neither."""
        one = np.diag(pairs)
        return np.stack([pairs, one[:, None] - pairs, one - pairs, whole - one[:, None] - one + pairs])

    n, toxic = cells(both, len(labels)), cells(toxic_both, labels.sum())
    sizes, share = np.maximum(n, 1), labels.mean()
    first, second, third, fourth = toxic / sizes
    strength = (first - second - third + fourth) ** 2 / (share * (1 - share) * (1 / sizes).sum(0))
    return np.where(n.min(0) >= LEAST_CELL, strength, 0).max(1, initial=0)


def fit(labels: np.ndarray, lists: list[np.ndarray], steps: int = 1500, seed: int = 5) -> Model:
    """Fit by AdaGrad on the logistic loss, in batches of 256."""
    n, toxic = len(labels), float(labels.sum())
    prior = (toxic + 0.5) / (n + 1)
    bias = float(np.log(prior / (1 - prior)))
    if not 0 < toxic < n:
        return Model({}, bias, np.zeros(0), np.zeros((0, FACTORS)))
    every = np.bincount(np.concatenate(lists), minlength=1 << HASH_BITS)
    hit = np.bincount(np.concatenate([x for x, y in zip(lists, labels) if y]), minlength=1 << HASH_BITS)
    miss = hit * n - every * toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        chi2 = np.nan_to_num(miss ** 2 * n / (every * (n - every.astype(float)) * toxic * (n - toxic)))
    chi2[every < LEAST_DOCUMENTS] = 0
    frequent = np.argsort(-every, kind="stable")[:PAIR_TERMS]
    frequent = frequent[every[frequent] >= LEAST_DOCUMENTS]
    strength = interactions(labels, lists, frequent)
    chi2[frequent] = np.maximum(chi2[frequent], np.where(strength >= LEAST_INTERACTION, strength, 0))
    kept = np.argsort(-chi2, kind="stable")[:MOST_TERMS]
    kept = kept[chi2[kept] >= LEAST_CHI2]
    number = np.full(1 << HASH_BITS, -1)
    number[kept] = np.arange(len(kept))
    rows = [number[x][number[x] >= 0] for x in lists]

    random = np.random.default_rng(seed)
    w, v = np.zeros(len(kept)), random.normal(0, 0.05, (len(kept), FACTORS))
    seen_w, seen_v, seen_b = np.full_like(w, 1e-3), np.full_like(v, 1e-3), 1e-3
    batches = max(1, n // 256)
    for _ in range(-(-steps // batches)):
        for part in np.array_split(random.permutation(n), batches):
            x = np.zeros((len(part), len(kept)))
            for i, row in enumerate(part):
                x[i, rows[row]] = 1
            sums = x @ v
            z = bias + x @ w + 0.5 * (sums ** 2 - x @ v ** 2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[part]) * np.where(labels[part] > 0, TOXIC_WEIGHT, 1) / len(part)
            down = error @ x
            for value, seen, slope in ((w, seen_w, down + 1e-5 * w), (v, seen_v, x.T @ (error[:, None] * sums) - down[:, None] * v + 1e-5 * v)):
                seen += slope ** 2
                value -= 0.1 * slope / np.sqrt(seen)
            seen_b += error.sum() ** 2
            bias -= 0.1 * error.sum() / np.sqrt(seen_b)
    return Model({int(t): i for i, t in enumerate(kept)}, float(bias), w, v)


def held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS) -> Model:
    """Fit on labelled rows that are not held out; of more than ``most``, a seeded choice."""
    sample = (labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = term_lists(texts).toArrow()
    lists = [np.frombuffer(x, "<i4") for x in rows.column("terms").to_pylist()]
    found = rows.column("toxic").to_numpy().astype(float)
    order = sorted(range(len(lists)), key=lambda i: (zlib.crc32(lists[i].tobytes()), found[i]))
    return fit(found[order], [lists[i] for i in order])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        terms = Terms(model.terms)
        for batch in slices(batches, "text"):
            scores = [model.score(terms(t.decode("utf-8", "replace"))) for t in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``documents`` that score below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    terms: list[Terms] = []

    def keep(texts: list[bytes]) -> np.ndarray:
        if not terms:
            terms.append(Terms(shared.value.terms))
        return np.array([shared.value.score(terms[0](t.decode("utf-8", "replace"))) < threshold for t in texts], bool)

    return kept_rows(documents, keep)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all ``documents``, with a model from four fifths of ``labels``."""
    documents = read_table(spark, base_dir, "documents")
    model = train(documents, read_table(spark, base_dir, "labels"))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score",
                                          (F.col("score") >= 0.5).cast("int").alias("predicted"))

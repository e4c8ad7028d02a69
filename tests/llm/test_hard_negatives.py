"""Mined negatives against an exhaustive search, and the score bounds that spare work."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from survey_indicators.llm import hard_negatives as hn

ROWS = "vec_id long, label int, embedding array<double>, rank string"


def exhaustive(rows, every):
    once = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            once[vec_id] = min(once.get(vec_id, (label, vector)), (label, vector))
    whole = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, (label, vector) in once.items()}
    found = []
    for a, (label, vector) in whole.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in whole.items() if i != a)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [(-s, i) for s, i, own in ranked if own != label and 80 * -minus <= 100 * -s <= 100 * -minus][:5]
            found += [(a, positive, rank, i, -minus, s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(found)


def mined(spark, rows, every):
    df = spark.createDataFrame([(*row, None) for row in rows], ROWS)
    out = hn.hard_negatives(df, F.col("id") % every == 0)
    return sorted(map(tuple, out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()))


def test_equals_an_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hn, "ANCHORS_PER_PASS", 30)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + 0.3 * rng.normal(size=8)).tolist()) for i in range(400)]
    # Odd rows: copies under several labels, repeated ids, nulls, no number, zeros, a short vector.
    rows += [(400 + i, i % 3, rows[0][2]) for i in range(60)] + [rows[5], (10, 2, rows[3][2]), (None, 1, rows[1][2]), (500, None, rows[1][2]), (505, 1, None)]
    rows += [(510, 1, [float("nan")] * 8), (515, 1, [None] * 8), (520, 1, [0.0] * 8), (525, 2, [1.0, 2.0]), (530, 2, []), (535, 1, [float("inf")] * 8)]
    found = mined(spark, rows, 5)
    assert found == exhaustive(rows, 5) and len(found) > 500


def test_large_components_are_scored_exactly(spark):
    rows = [(i, i % 2, [3.0e5 + i / 256, 1.0e5 - i / 256, 7.0]) for i in range(20)]
    assert mined(spark, rows, 4) == exhaustive(rows, 4)


def test_an_empty_table_has_no_negatives(spark):
    assert mined(spark, [], 1) == [] and mined(spark, [(1, None, None)], 1) == []


@pytest.mark.parametrize("spread", [0.0, 0.1, 2.0])
def test_bounds_hold_and_spare_work(spread):
    rng = np.random.default_rng(5)
    references = rng.normal(size=(4, 6))
    references /= np.linalg.norm(references, axis=1)[:, None]

    def rows(vectors):
        norms = np.linalg.norm(vectors, axis=1)
        return hn.Rows(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors, norms,
                       np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1)[:, None], -1, 1)))

    block = rows(np.floor(256 * (references[0] + spread * rng.normal(size=(50, 6)))))
    anchors = rows(np.floor(256 * rng.normal(size=(300, 6))))
    low, high = hn.score_bounds(anchors, block)
    scores = anchors.vectors @ block.vectors.T
    assert (low <= scores.min(1)).all() and (scores.max(1) <= high).all()
    if not spread:
        assert (high - low < 0.05 * anchors.norms * block.norms.max() + 3).all()

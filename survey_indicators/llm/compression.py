"""Quality rules from compression: repetitive text shrinks too much, noise too little.

``measure`` takes Zstandard ratios (bytes before : after) of each whole text and of its fixed
chunks, with a few word counts. How far prose shrinks depends on its length, so
``fit_limits`` learns a curve of the usual ratio by length from documents known to be good,
and a band around it. The default limits, measured on 3,243 good documents, take part in every
fit like ``DEFAULT_WEIGHT`` documents more, so few good documents move them a little and many
replace them. ``judge`` keeps a document whose own ratio lies in the band and of whose
chunks no more than ``MOST_ODD_CHUNKS`` lie outside.

Defined cases: a null or empty text has no words and is rejected by the word minimum; repeated
rows are judged one by one; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_indicators.llm.common import as_bytes, read_table, slices, stored

LEVEL = 3
CHUNK_BYTES = 4096
MOST_ODD_CHUNKS = 0.25
#: Widths of the band below and above the curve, in standard deviations of good documents.
BELOW, ABOVE = 5.0, 3.4
#: Good documents that the default limits count for in a fit.
DEFAULT_WEIGHT = 100

_MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, n_bytes long, ratio double, chunk_bytes array<long>, chunk_ratios array<double>")


@dataclass(frozen=True)
class Limits:
    """Usual ratio as a polynomial of log2(bytes) between two lengths, and its deviation."""

    curve: tuple[float, ...] = (-0.01802, 0.55208, -1.86872)
    deviation: float = 0.0507
    shortest: float = 8.367
    longest: float = 14.726

    def usual(self, x):
        """The curve at ``x``, a column or numbers."""
        found = 0.0 * x
        for factor in self.curve:
            found = found * x + factor
        return found

    def holds(self, n_bytes: Column, ratio: Column) -> Column:
        x = F.least(F.greatest(F.log2(n_bytes), F.lit(self.shortest)), F.lit(self.longest))
        usual = self.usual(x)
        return ratio.between(usual - BELOW * self.deviation, usual + ABOVE * self.deviation)


def _repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that the text holds twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    code = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pair = np.unique(code[:-2] * len(number) + code[1:-1], return_inverse=True)[1]
    _, window, times = np.unique(pair * len(number) + code[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def _measured(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    string = text.decode("utf-8", "replace")
    cuts = range(0, max(1, len(text) - CHUNK_BYTES // 2), CHUNK_BYTES)
    chunks = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]

    def ratio(data: bytes) -> float:
        return len(data) / len(compressor.compress(data))

    return (len(words), len(string) - sum(map(string.count, " \t\n\v\f\r")), sum(map(string.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), _repeated_words(words), len(text), ratio(text),
            [len(c) for c in chunks], [ratio(c) for c in chunks])


def measure(documents: DataFrame) -> DataFrame:
    """Word counts and compression ratios of every whole text (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in slices(batches, "text"):
            columns = zip(*(_measured(text, compressor) for text in as_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in columns)],
                names=[part.split()[0] for part in _MEASURES.split(", ")])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _MEASURES)


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def fit_limits(good: DataFrame) -> Limits:
    """Limits from the measures of good documents, summed per half octave of length."""
    bands = (good.where(~base_failed()).groupBy(F.floor(2 * F.log2("n_bytes")).alias("band"))
             .agg(F.count("*").alias("n"), F.avg(F.log2("n_bytes")).alias("x"), F.avg("ratio").alias("ratio"),
                  F.var_pop("ratio").alias("variance")).orderBy("band").toPandas())
    default = Limits()
    spread = np.linspace(default.shortest, default.longest, 14)
    x, ratio, n, variance = (np.append(bands[name].to_numpy(float), more) for name, more in (
        ("x", spread), ("ratio", default.usual(spread)), ("n", np.full(len(spread), DEFAULT_WEIGHT / len(spread))),
        ("variance", np.full(len(spread), default.deviation ** 2))))
    curve = np.polyfit(x, ratio, 2, w=np.sqrt(n))
    deviation = float(np.sqrt(np.average(variance + (ratio - np.polyval(curve, x)) ** 2, weights=n)))
    return Limits(tuple(map(float, curve)), max(deviation, 0.01), float(x.min()), float(x.max()))


def judge(measures: DataFrame, limits: Limits) -> DataFrame:
    """Add ``base_failed`` and ``kept``."""
    odd = F.filter(F.arrays_zip("chunk_bytes", "chunk_ratios"),
                   lambda c: ~limits.holds(c["chunk_bytes"], c["chunk_ratios"]))
    usual = limits.holds(F.col("n_bytes"), F.col("ratio")) & (F.size(odd) <= MOST_ODD_CHUNKS * F.size("chunk_bytes"))
    return measures.withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & usual)


def compression_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all ``documents``, with limits from those that ``labels`` marks as good."""
    measures = stored(measure(read_table(spark, base_dir, "documents")), "compression")
    good = read_table(spark, base_dir, "labels").where("quality = 1").select("doc_id").distinct()
    judged = judge(measures, fit_limits(measures.join(good, "doc_id", "left_semi")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")

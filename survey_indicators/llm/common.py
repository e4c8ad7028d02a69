"""Helpers that the operators of this package share."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from survey_indicators.session import work_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
#: ``bytes.split()`` splits at exactly these, which keeps Python and SQL word counts equal.
WORD = r"[^\x20\x09-\x0D]+"
WHITE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Later steps start from the written files, so a lost executor costs only its own tasks,
    and values that were computed once stay the same in every later step.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of about ``most`` bytes of ``column``, one row at least."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            rows = batch.num_rows - at
            while rows > 1 and batch.slice(at, rows).column(column).nbytes > most:
                rows = (rows + 1) // 2
            yield batch.slice(at, rows)
            at += rows


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def kept_rows(documents: DataFrame, keep: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """The rows, with all columns, for whose texts ``keep`` says so; nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(keep(as_bytes(batch.column("text"))), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


class WordNumbers:
    """Turns texts into the numbers of their lower-case words.

    Texts are cut at white space first, and each piece's numbers are remembered, as most pieces
    come again and again. Beyond ``REMEMBERED`` pieces the memory is emptied and filled anew.
    """

    REMEMBERED = 500_000
    WORD = re.compile(r"\w+")

    def __init__(self, number: Callable[[str], int]):
        self.number, self.known = number, {}

    @classmethod
    def words(cls, piece: bytes) -> list[str]:
        """The lower-case words of a piece; one of plain letters and digits alone is a word itself."""
        return [piece.lower().decode()] if piece.isalnum() else cls.WORD.findall(piece.decode("utf-8", "replace").lower())

    def __call__(self, text: bytes) -> np.ndarray:
        pieces, known = text.split(), self.known
        if len(known) > self.REMEMBERED:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = array("i", map(self.number, self.words(piece))).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)

"""Token ids of a corpus, stored in entropy-coded blocks that decode independently.

``write_archive`` tokenizes every document, counts the ids of the whole corpus, and writes one
row per block: a run of whole documents in ascending ``doc_id`` order, coded by
``rans.encode`` with one frequency table for all blocks. ``read_documents`` decodes the blocks
in parallel. An archive is a folder with ``blocks`` and ``frequencies`` in Parquet.

Defined cases: a null text is an empty document, which still gets the end id; null ``doc_id``
rows come first; repeated rows are kept one by one; an empty table gives an empty archive.
Other columns are ignored.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from survey_indicators.llm import rans
from survey_indicators.llm.common import as_bytes, read_table, slices, stored
from survey_indicators.session import work_dir

END_ID = 2
BLOCK_IDS = 1 << 20
#: Words that a task remembers; beyond it, the memory is emptied and filled anew.
REMEMBERED_WORDS = 600_000

_BLOCK = ("shard int, block int, first_id long, n_ids long, doc_ids array<long>, "
          "doc_lengths array<long>, ids binary")
_DOCUMENT = "shard int, doc_id long, start long, n_tokens long, ids binary"


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    Only for tokenizers that lower-case texts and split them at white space and between
    letters and punctuation, so that the ids of a text are those of its words in turn.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        size = self.tokenizer.get_vocab_size()
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words of letters go through the tokenizer as one text.

        That is faster, and the ids part again after each token that closes a word.
        """
        letters = [w for w in words if w.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist() if len(ids) else []
        if len(ends) != len(letters):
            letters, ends = [], []
        data = ids.tobytes()
        coded = dict(zip(letters, (data[a:b] for a, b in zip([0, *ends], ends))))
        others = [w for w in words if w not in coded]
        for word, code in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            coded[word] = array("I", code.ids).tobytes()
        return [coded[w] for w in words]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # The tokenizer lower-cases, except in the names of its special tokens.
        words = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        new: set[bytes] = set()
        for text in words:
            new.update(set(text).difference(known))
        # A stop or comma after a letter or digit is a token of its own.
        ended = {w for w in new if w[-1:] in (b".", b",") and w[-2:-1].isalnum()}
        plain = list((new - ended).union((w[:-1] for w in ended), (b".", b",")).difference(known))
        known.update(zip(plain, self._encode_words([w.decode("utf-8", "replace") for w in plain])))
        for word in ended:
            known[word] = known[word[:-1]] + known[word[-1:]]
        out = [b"".join(map(known.__getitem__, w)) for w in words]
        for word in new.union(plain):
            if len(word) > 64:
                del known[word]
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def write_archive(documents: DataFrame, tokenizer_json: str, path: str, end_id: int = END_ID,
                  block_ids: int = BLOCK_IDS) -> str:
    """Write the archive of ``documents`` (doc_id, text) to the folder ``path``."""
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenized documents of one sorted partition, gathered to blocks."""
        encoder, shard = _encoder(vocabulary.value), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        block, first, doc_ids, lengths, parts, size = 0, 0, [], [], [], 0

        def row() -> pa.RecordBatch:
            data = np.frombuffer(b"".join(parts), "<u4")
            small = data.astype("<u2") if len(data) and data.max() < 1 << 16 else data
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()),
                 pa.array([first], pa.int64()), pa.array([size], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([small.tobytes()], pa.binary())],
                names=["shard", "block", "first_id", "n_ids", "doc_ids", "doc_lengths", "ids"])

        for batch in slices(batches, "text", 4 << 20):
            coded = encoder.encode(as_bytes(batch.column("text")))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coded):
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4 + 1)
                parts += (ids, end)
                size += lengths[-1]
                if size >= block_ids:
                    yield row()
                    block, first, doc_ids, lengths, parts, size = block + 1, first + size, [], [], [], 0
        if doc_ids:
            yield row()

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    raw = stored(ordered.mapInArrow(pack, _BLOCK), "token-blocks")
    counts = raw.select("n_ids", "ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(read_table_of(spark, path))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", 1):
            payload = rans.encode(_ids(batch, 0), table.value)
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array([payload], pa.binary()))

    raw.mapInArrow(code, _BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")
    return path


def _ids(batch: pa.RecordBatch, row: int) -> np.ndarray:
    data, n = batch.column("ids")[row].as_py(), batch.column("n_ids")[row].as_py()
    return np.frombuffer(data, "<u2" if len(data) == 2 * n else "<u4")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            more = np.bincount(_ids(batch, row), minlength=len(total))
            more[:len(total)] += total
            total = more
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])


def read_table_of(spark: SparkSession, path: str) -> rans.FrequencyTable:
    """The archive's frequency table; it has a row per id of the vocabulary at most."""
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return rans.frequency_table(counts)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids."""
    table = spark.sparkContext.broadcast(read_table_of(spark, path))

    def open_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", 1):
            ids = rans.decode(batch.column("ids")[0].as_py(), table.value).astype("<u4")
            lengths = np.array(batch.column("doc_lengths")[0].as_py(), np.int64)
            ends = np.cumsum(lengths)
            n, start = len(lengths), ends - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, batch.column("shard")[0].as_py(), np.int32)),
                 batch.column("doc_ids").flatten(),
                 pa.array(start + batch.column("first_id")[0].as_py()), pa.array(lengths),
                 pa.array([ids[a:b].tobytes() for a, b in zip(start, ends)], pa.binary())],
                names=["shard", "doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    # A row per shard, that is per partition of the writing job.
    before = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))
    return (blocks.mapInArrow(open_blocks, _DOCUMENT).join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def archive_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Archive ``documents`` in the shared work folder and list what reads back."""
    path = write_archive(documents, tokenizer_file(spark, "word_bpe_49k.json"), work_dir(spark, "tokens"))
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start, length and checksum of every document's ids, from the archive of ``documents``."""
    return archive_documents(spark, read_table(spark, base_dir, "documents"))

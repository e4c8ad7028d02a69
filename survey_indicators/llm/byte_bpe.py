"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a piece of text has one valid encoding, and so one last token. ``Prefixes``
stores that token for each prefix. The last token of a longer prefix is the one that may follow
the stored token where it starts, so a piece is encoded in one pass without merging pairs. Text
that is appended only adds prefixes, and after an edit the stored tokens are found again as soon
as ``longest`` of them in a row are what they were.

``encode`` and ``decode`` do this for whole tables: texts are split by the vocabulary's pattern,
each piece is encoded by itself, and pieces that come again are remembered.

Defined cases: a null or empty text has no tokens; bytes that aren't UTF-8 count as U+FFFD;
repeated rows are encoded one by one, null ``doc_id`` included; an empty table gives an empty
result. Other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_indicators.llm.common import as_bytes, read_table, slices

#: How texts are split before encoding: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before anything but white space starts a new piece under ``PATTERN``, wherever it is.
CUT = re.compile(r"[ ](?=[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])")
#: Pieces, words and token pairs that a task remembers; beyond it, the memory is filled anew.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


class Vocabulary:
    """Tokens by rank, with what tells whether two of them may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.text = {rank: token for token, rank in ranks.items()}
        #: The two tokens that each token is merged from; none for a single byte.
        self.halves: dict[int, tuple[int, int]] = {}
        #: The token that each end of a token is, or -1. It bounds the search for a last token.
        self.ends: dict[bytes, int] = {}
        self.longest = max(map(len, ranks), default=0)
        for token, rank in ranks.items():
            for at in range(1, len(token)):
                self.ends.setdefault(token[at:], -1)
            parts = self._merged(token, rank)
            # A token that merging never reaches stands for a whole piece only.
            if len(parts) <= 2:
                self.ends[token] = rank
            if len(parts) == 2:
                self.halves[rank] = ranks[parts[0]], ranks[parts[1]]
                if max(len(p) > 1 and ranks[p] for p in parts) > rank:
                    raise ValueError(f"token {token!r} ranks before a token that it is merged from")
        #: Answers of ``may_follow`` so far, by both ranks in one number.
        self.pairs: dict[int, bool] = {}

    def _merged(self, token: bytes, below: int) -> list[bytes]:
        """The parts of ``token`` after all merges that rank before ``below``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their bytes are encoded together.

        They don't if a part at the end of ``left`` and one at the start of ``right`` merge
        before either is merged into its own token. Of equal merges, the left one comes first.
        """
        never = len(self.text) + 256
        starts, part, until = [], right, never
        while part is not None:
            starts.append((self.text[part], until))
            until, part = part, self.halves.get(part, (None,))[0]
        apart, part, until = True, left, never
        while part is not None and apart:
            apart = not any(self.ranks.get(self.text[part] + start, never) < min(until, ends + 1) for start, ends in starts)
            until, part = part, self.halves.get(part, (None, None))[1]
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        self.pairs[left << 32 | right] = apart
        return apart


class Prefixes:
    """A piece of bytes with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        self.piece += more
        self._extend(len(self.piece))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``stop``, and encode again as far as needed."""
        known = self.last[stop + 1:]
        self.piece = self.piece[:start] + new + self.piece[stop:]
        del self.last[start + 1:]
        self._extend(start + len(new))
        same = 0
        for done, token in enumerate(known):
            if same == self.vocabulary.longest:
                self.last += known[done:]
                return
            self._extend(len(self.last))
            same = same + 1 if self.last[-1] == token else 0

    def _extend(self, size: int) -> None:
        """Find the last tokens of all prefixes up to ``size`` bytes."""
        piece, last, ends, pairs = self.piece, self.last, self.vocabulary.ends, self.vocabulary.pairs
        for end in range(len(last), size + 1):
            for start in range(end - 1, -1, -1):
                token = ends.get(piece[start:end])
                if token is None:
                    raise ValueError(f"no token of the vocabulary ends the bytes {piece[:end][-self.vocabulary.longest:]!r}")
                if token < 0:
                    continue
                apart = pairs.get(last[start] << 32 | token) if start else True
                if apart or apart is None and self.vocabulary.may_follow(last[start], token):
                    last.append(token)
                    break

    def tokens(self) -> list[int]:
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.text[found[-1]])
        return found[::-1]


class TextEncoder:
    """Encodes texts piece by piece; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            ids = np.array([whole] if whole is not None else Prefixes(self.vocabulary, data).tokens(), "<u4").tobytes()
            if len(piece) <= LONGEST_REMEMBERED:
                self.pieces[piece] = ids
        return ids

    def _text(self, text: str) -> bytes:
        return b"".join(map(self._piece, self.split(text)))

    def encode(self, text: str) -> bytes:
        """Ids of a text. It is cut before words first, as most words come again and again."""
        for known in (self.pieces, self.words):
            if len(known) > REMEMBERED:
                known.clear()
        first, *words = CUT.split(text)
        new = {word: self._text(" " + word) for word in set(words).difference(self.words)}
        self.words.update((word, ids) for word, ids in new.items() if len(word) <= LONGEST_REMEMBERED)
        known = self.words if len(new) == 0 else {**new, **{w: self.words[w] for w in set(words).difference(new)}}
        return self._text(first) + b"".join(map(known.__getitem__, words))


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


_encoders: dict[int, TextEncoder] = {}


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens and ids of every whole text; ids are little-endian unsigned 32-bit integers."""
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps what it remembers from task to task.
        if id(shared.value) not in _encoders:
            _encoders.clear()
            _encoders[id(shared.value)] = TextEncoder(shared.value)
        encoder = _encoders[id(shared.value)]
        for batch in slices(batches, "text"):
            ids = [encoder.encode(text.decode("utf-8", "replace")) for text in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with ``data``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in slices(batches, "ids"):
            data = [b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in as_bytes(batch.column("ids"))]
            yield batch.append_column("data", pa.array(data, pa.binary()))

    encoded = encoded.select("doc_id", "n_tokens", "ids")
    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids binary, data binary")


def byte_tokens(spark: SparkSession, base_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = decode(encode(read_table(spark, base_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))

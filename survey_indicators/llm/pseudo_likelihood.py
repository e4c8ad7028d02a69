"""Scores documents by how well a masked word model predicts each word from both sides.

The model is a small window network: the ``SIDE`` words before and after a place, each with an
embedding of its own for that distance, give a hidden vector, and from it come the distributions
of the turns that lead down a tree to the word. A document's pseudo-log-likelihood
is the sum of the log-probabilities of all its words, each given its neighbours.

The vocabulary comes from counts of all words of the corpus and grows with the square root of
the number of different words, so that it fits into a task's memory for any corpus. The network
predicts a word beyond it as one of ``ENDINGS`` groups by its ending; the word's own share of
its group comes from a join with the counts, so every word has a probability of its own.

Training covers every word of every document: each task learns to predict the words of its
texts, in runs of ``RUN`` in random order, a part of them in each of ``ROUNDS`` rounds, and
after each round the tasks' parameters are averaged.

Defined cases: a null or empty text has no words, log-likelihood 0 and no mean; repeated rows
are scored one by one; a word that the corpus lacks counts as seen once; an empty table gives
an empty result. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import count
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_indicators.llm.common import WHITE, WordNumbers, as_bytes, read_table, slices, stored

#: Words with a symbol of their own, for each square root of the number of different words.
OWN_SYMBOLS = 8
ENDINGS = 63
HIDDEN = 16
#: Turns that lead to a symbol, so that a word's cost grows with the cube root of the vocabulary.
LEVELS = 3
SIDE = 2
ROUNDS = 2
RATE = 0.05
#: Neighbouring words that are learned together; words per step of training, and per pass of scoring.
RUN, STEP, BATCH = 8, 512, 1024
#: Logits are held within this bound, so that no exponential overflows.
LARGEST = 80
#: Tasks that average the parameters of all others.
MERGERS = 8


class Vocabulary:
    """Symbol 0 stands outside a text, 1 to ``ENDINGS`` for rare words, the rest for one word each.

    Words are in order of their letters, so that alike ones share most turns of the network.

    ``rare`` has the number of places that each symbol up to ``ENDINGS`` has in the corpus.
    """

    def __init__(self, words: list[str], rare: np.ndarray):
        self.symbols = {w: ENDINGS + 1 + i for i, w in enumerate(sorted(words))}
        self.rare = rare
        #: Branches of each turn, an even number, with room for all symbols.
        self.branches = next(n for n in count(2, 2) if n ** LEVELS >= ENDINGS + 1 + len(words))

    def __call__(self, word: str) -> int:
        return self.symbols.get(word) or 1 + zlib.crc32(word[-2:].encode()) % ENDINGS


class Network:
    """Finds a symbol in ``LEVELS`` turns, each into one of ``branches``; every junction has a bias of its own."""

    def __init__(self, branches: int, parameters: np.ndarray | None = None):
        self.branches, self.above = branches, branches ** np.arange(LEVELS - 1, -1, -1)
        self.first = np.array([sum(branches ** i for i in range(level)) for level in range(LEVELS)])
        shapes = {"near": (branches ** LEVELS, 2 * SIDE * HIDDEN), "turns": (HIDDEN, LEVELS * branches),
                  "bias": (sum(branches ** i for i in range(LEVELS)), branches)}
        if parameters is None:
            random = np.random.default_rng(3)
            parameters = np.concatenate([random.normal(0, 0.0 if k == "bias" else 0.1, s).ravel() for k, s in shapes.items()])
        self.all, at = parameters.astype(np.float32), 0
        for name, shape in shapes.items():
            setattr(self, name, self.all[at:at + int(np.prod(shape))].reshape(shape))
            at += int(np.prod(shape))

    def forward(self, runs: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the words of ``runs``, rows of symbols with ``SIDE`` more at both ends: which places hold one, hidden
        vectors, junctions passed, where each turn's own branch lies in the logits, and these."""
        near, n = self.near.take(runs.ravel(), 0).reshape(*runs.shape, -1), runs.shape[1] - 2 * SIDE
        hidden = sum(near[:, at:at + n, i * HIDDEN:(i + 1) * HIDDEN] for i, at in enumerate(STARTS)).reshape(-1, HIDDEN)
        symbols = runs[:, SIDE:SIDE + n].ravel()
        words = np.flatnonzero(symbols)
        hidden = np.tanh(hidden.take(words, 0))
        upto = symbols.take(words)[:, None] // self.above
        higher = upto // self.branches
        own = upto - higher * self.branches + np.arange(upto.size).reshape(upto.shape) * self.branches
        junctions = (self.first + higher).ravel()
        logits = self.bias.take(junctions, 0)
        logits += (hidden @ self.turns).reshape(logits.shape)
        if len(logits) and max(logits.max(), -logits.min()) > LARGEST:
            np.clip(logits, -LARGEST, LARGEST, out=logits)
        return words, hidden, junctions, own, logits

    def log_likelihood(self, runs: np.ndarray) -> np.ndarray:
        *_, own, logits = self.forward(runs)
        found = logits.ravel().take(own)
        return (found - np.log(_row_sums(np.exp(logits, out=logits)).reshape(own.shape))).sum(1)

    def learn(self, runs: np.ndarray, seen: "Network") -> int:
        """One AdaGrad step, which gives the number of words; ``seen`` holds the squared slopes so far."""
        words, hidden, junctions, own, wrong = self.forward(runs)
        if not len(words):
            return 0
        np.exp(wrong, out=wrong)
        wrong /= _row_sums(wrong)[:, None]
        wrong.ravel()[own.ravel()] -= 1
        each, n = wrong.reshape(len(words), -1), runs.shape[1] - 2 * SIDE
        back = np.zeros((len(runs) * n, HIDDEN), np.float32)
        back[words] = (each @ self.turns.T) * (1 - hidden * hidden)
        near = np.zeros((*runs.shape, self.near.shape[1]), np.float32)
        for i, at in enumerate(STARTS):
            near[:, at:at + n, i * HIDDEN:(i + 1) * HIDDEN] = back.reshape(len(runs), n, HIDDEN)
        self._step(seen, "turns", np.arange(HIDDEN), hidden.T @ each)
        # Only the rows that these words use have a slope.
        self._step(seen, "bias", *_sums(junctions, wrong))
        self._step(seen, "near", *_sums(runs.ravel(), near.reshape(-1, near.shape[2])))
        return len(words)

    def _step(self, seen: "Network", name: str, rows: np.ndarray, slope: np.ndarray) -> None:
        # Each row is moved as one item.
        value, squares = (getattr(x, name).reshape(-1, slope.shape[1]).view(f"V{4 * slope.shape[1]}").ravel() for x in (self, seen))
        total = slope * slope
        total += squares.take(rows).view(np.float32).reshape(slope.shape)
        squares[rows] = total.view(squares.dtype).ravel()
        total += 1e-6
        np.sqrt(total, out=total)
        slope *= RATE
        slope /= total
        value[rows] = (value.take(rows).view(np.float32).reshape(slope.shape) - slope).view(value.dtype).ravel()


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], np.float32)


def _sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows``, and the sum of the ``values`` of each."""
    # Numbers of two bytes are sorted by radix.
    order = np.argsort(rows.astype(np.uint16) if rows.max() < 1 << 16 else rows, kind="stable")
    rows = rows.take(order)
    first = np.concatenate([[0], np.flatnonzero(rows[1:] != rows[:-1]) + 1])
    # Two columns, of which there is an even number, are added at a time.
    pairs = values.take(order, 0).view(np.complex64)
    return rows.take(first), np.add.reduceat(pairs, first, axis=0).view(np.float32)


#: Where the neighbours of a run's words start in it: all but the words themselves.
STARTS = [at for at in range(2 * SIDE + 1) if at != SIDE]


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each lower-case word occurs in the whole corpus.

    Spark counts the pieces between white space, and only different pieces are taken apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for piece, n in zip(as_bytes(batch.column("piece")), batch.column("n").to_pylist()):
                for word in WordNumbers.words(piece):
                    words[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["word", "n"])

    pieces = documents.select(F.explode(F.split("text", WHITE)).alias("piece")).groupBy("piece").agg(F.count("*").alias("n"))
    return pieces.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def in_symbols(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """row, doc_id, the ``symbols`` of all words (four bytes each) and the rare words of each text.

    Texts are taken apart once; learning and scoring read the symbols.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, rows = shared.value, TaskContext.get().partitionId() << 33
        # Words are numbered as they come, and rare ones keep their number beside their symbol.
        known, symbol_of = {}, []

        def number(word: str) -> int:
            if word not in known:
                known[word] = len(known)
                symbol_of.append(vocabulary(word))
            return known[word]

        numbers = WordNumbers(number)
        for batch in slices(batches, "text"):
            found = [numbers(text) for text in as_bytes(batch.column("text"))]
            own, lengths = np.concatenate(found), np.array([len(words) for words in found])
            symbols = np.array(symbol_of, np.int32)[own] if len(own) else own
            rare = np.flatnonzero(symbols <= ENDINGS)
            pairs, times = np.unique(np.repeat(np.arange(len(lengths)), lengths)[rare] * max(1, len(known)) + own[rare], return_counts=True)
            text, word = np.divmod(pairs, max(1, len(known)))
            words = pa.StructArray.from_arrays([pa.array(list(known), pa.string()).take(pa.array(word)), pa.array(times, pa.int64())], names=["word", "times"])
            starts = pa.array(np.searchsorted(text, np.arange(len(lengths) + 1)), pa.int32())
            each = pa.array([x.tobytes() for x in np.split(symbols, np.cumsum(lengths)[:-1])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(rows + np.arange(len(lengths))), batch.column("doc_id"), each, pa.ListArray.from_arrays(starts, words)],
                                             names=["row", "doc_id", "symbols", "rare"])
            rows += len(lengths)

    kind = "row long, doc_id long, symbols binary, rare array<struct<word string, times long>>"
    return stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, kind), "word-symbols")


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts in one array with symbol 0 around each, and how many words each has."""
    found, gap = [x.as_py() for x in texts], bytes(4 * SIDE)
    symbols = np.frombuffer(gap + b"".join(x + gap for x in found), np.int32)
    return symbols, np.array([len(x) // 4 for x in found])


def _runs(symbols: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` padded ``symbols`` from each of ``starts`` on, with ``SIDE`` more at both ends."""
    return symbols.take(starts[:, None] + np.arange(-SIDE, size + SIDE), mode="clip")


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    """The most frequent words of ``counts`` (word, n), and how often those of each ending group occur besides."""
    size = ceil(OWN_SYMBOLS * sqrt(counts.count()))
    words = counts.orderBy(F.desc("n"), "word").limit(size).toPandas()
    rare = np.zeros(ENDINGS + 1)
    if len(words) == size > 0:
        n, word = int(words["n"].iloc[-1]), words["word"].iloc[-1]
        ending = F.crc32(F.substring("word", -2, 2).cast("binary")) % ENDINGS + 1
        beyond = counts.where((F.col("n") < n) | (F.col("n") == n) & (F.col("word") > word))
        for row in beyond.groupBy(ending.alias("symbol")).agg(F.sum("n").alias("n")).collect():
            rare[row["symbol"]] = row["n"]
    return Vocabulary(words["word"].tolist(), rare)


def _of_turn(lengths: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """Which items of lists of these ``lengths`` are learned in round ``turn``; each item has one round."""
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return within % rounds == turn


def train(documents: DataFrame, rounds: int = ROUNDS) -> tuple[Vocabulary, Network, DataFrame]:
    """The model's vocabulary and network, and the counts (word, n) of all words."""
    counts = stored(word_counts(documents), "word-counts")
    vocabulary = vocabulary_of(counts)
    return vocabulary, fitted(in_symbols(documents, vocabulary), vocabulary, rounds), counts


def fitted(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Network:
    """The network that has learned all words of ``texts`` (symbols)."""
    spark, branches = texts.sparkSession, vocabulary.branches
    network = Network(branches)
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(network.all)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own, seen, n = Network(branches, shared.value.copy()), Network(branches, np.zeros_like(shared.value)), 0
            random = np.random.default_rng([turn, TaskContext.get().partitionId()])
            for batch in slices(batches, "symbols"):
                symbols, _ = _padded(batch.column("symbols"))
                starts = np.arange(SIDE, len(symbols) - SIDE, RUN)
                starts = random.permutation(starts[_of_turn(np.array([len(starts)]), turn, rounds)])
                for at in range(0, len(starts), STEP // RUN):
                    n += own.learn(_runs(symbols, starts[at:at + STEP // RUN], RUN), seen)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([own.all.tobytes()], pa.binary())], names=["n", "parameters"])

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total = 0, 0.0
            for row in (r for batch in batches for r in batch.to_pylist()):
                n += row["n"]
                total = total + row["n"] * np.frombuffer(row["parameters"], np.float32).astype(float)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([(total / n).astype(np.float32).tobytes()], pa.binary())], names=["n", "parameters"])

        kind = "n long, parameters binary"
        merged = texts.select("symbols").mapInArrow(learn, kind).repartition(MERGERS).mapInArrow(merge, kind).toArrow()
        last = list(merge(iter(merged.to_batches())))
        if last:
            network = Network(branches, np.frombuffer(last[0].column("parameters")[0].as_py(), np.float32).copy())
    return network


def score(documents: DataFrame, vocabulary: Vocabulary, network: Network, counts: DataFrame) -> DataFrame:
    """doc_id, n_words, log_likelihood and mean_log_likelihood of every whole text."""
    return score_symbols(in_symbols(documents, vocabulary), vocabulary, network, counts)


def score_symbols(texts: DataFrame, vocabulary: Vocabulary, network: Network, counts: DataFrame) -> DataFrame:
    """The same for texts that are symbols already."""
    shared, branches = texts.sparkSession.sparkContext.broadcast((network.all, vocabulary.rare)), vocabulary.branches

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, rare_places = shared.value
        network, log_rare = Network(branches, parameters), np.log(np.maximum(rare_places, 1))
        for batch in slices(batches, "symbols"):
            symbols, lengths = _padded(batch.column("symbols"))
            each = [network.log_likelihood(_runs(symbols, np.array([at]), BATCH)) for at in range(SIDE, len(symbols), BATCH)]
            each = np.concatenate(each or [np.zeros(0)]).astype(float)
            words = symbols[symbols > 0]
            rare = np.flatnonzero(words <= ENDINGS)
            each[rare] -= log_rare[words[rare]]
            upto, ends = np.concatenate([[0.0], np.cumsum(each)]), np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(upto[ends] - upto[ends - lengths])],
                                             names=["row", "doc_id", "n_words", "log_likelihood"])

    scored = texts.select("row", "doc_id", "symbols").mapInArrow(run, "row long, doc_id long, n_words long, log_likelihood double")
    # A rare word's share of its group is its count by the group's; the logarithm of a single one is 0.
    shares = (texts.select("row", F.inline("rare")).join(counts.where("n > 1"), "word")
              .groupBy("row").agg(F.sum(F.col("times") * F.log("n")).alias("shares")))
    whole = F.col("log_likelihood") + F.coalesce("shares", F.lit(0.0))
    return (scored.join(shares, "row", "left").select("doc_id", "n_words", whole.alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))


def likelihood_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all ``documents`` with a model trained on them."""
    documents = read_table(spark, base_dir, "documents")
    counts = stored(word_counts(documents), "word-counts")
    vocabulary = vocabulary_of(counts)
    texts = in_symbols(documents, vocabulary)
    return score_symbols(texts, vocabulary, fitted(texts, vocabulary), counts)

"""Byte-level BPE against the tiktoken library, and its prefixes after appends and edits."""

import os
import random

import numpy as np
import pytest
import tiktoken

from survey_indicators.llm import byte_bpe

# Made-up letters, signs and white space of several kinds.
SIGNS = "ab eisth  \n\t\r'.,!?019\x1c\xa0\u2003\u3000éßж漢かな😀"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return byte_bpe.Vocabulary(ranks)


def test_random_texts_encode_as_the_library_does(vocabulary, library):
    rng, encoder = random.Random(1), byte_bpe.TextEncoder(vocabulary)
    for _ in range(5000):
        text = "".join(rng.choices(SIGNS, k=rng.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text), repr(text)


def test_appends_and_edits_equal_a_new_encoding(vocabulary, ranks):
    rng, tokens = random.Random(2), [t for t in ranks if len(t) > 2]
    for _ in range(500):
        piece = b"".join(rng.choices(tokens, k=rng.randint(1, 50)))
        edited = byte_bpe.Prefixes(vocabulary, piece)
        for _ in range(3):
            start = rng.randint(0, len(piece))
            stop, new = min(len(piece), start + rng.randint(0, 9)), rng.choice([b"", *rng.sample(tokens, 2)])
            piece = piece[:start] + new + piece[stop:]
            edited.replace(start, stop, new)
        edited.append(new)
        whole = byte_bpe.Prefixes(vocabulary, piece + new)
        assert edited.piece == whole.piece and edited.last == whole.last


def test_only_some_prefixes_are_searched_again(vocabulary):
    words = byte_bpe.Prefixes(vocabulary, b"interchangeable" * 400)
    before, searched = list(words.last), []
    extend = words._extend
    words._extend = lambda size: (searched.append(size), extend(size))
    words.replace(10, 11, b"x")
    assert len(searched) < 200 and words.last[-1000:] == before[-1000:]


def test_tables_round_trip(spark, ranks, library):
    texts = ["one word, two words", None, "", "a" * 5000 + " end", "tab\tand\r\n\r\n  spaces   ", "one word, two words", "<|endoftext|>"]
    documents = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    decoded = {(r.doc_id, bytes(r.data).decode(), r.n_tokens, tuple(np.frombuffer(r.ids, "<u4").tolist()))
               for r in byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).collect()}
    assert decoded == {(i or None, t or "", len(ids), tuple(ids)) for i, t in enumerate(texts) for ids in [library.encode_ordinary(t or "")]}
    assert byte_bpe.decode(byte_bpe.encode(documents.limit(0), ranks), ranks).count() == 0


def test_a_token_that_merging_never_reaches_stands_for_whole_pieces(spark):
    ranks = {bytes([b]): i for i, b in enumerate(b"abcd")} | {b"bc": 4, b"abcd": 5}
    encoder = byte_bpe.TextEncoder(byte_bpe.Vocabulary(ranks), r"[a-d]+")
    library = tiktoken.Encoding("small", pat_str=r"[a-d]+", mergeable_ranks=ranks, special_tokens={})
    for text in ("abcd", "abcda", "bcd", "aabcd"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)

"""The archive gives back exactly the ids of a plain tokenizer run."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from survey_indicators.llm import rans
from survey_indicators.llm.token_archive import WordEncoder, archive_documents, read_documents, tokenizer_file, write_archive

ODD = ["", " \n\t ", "Hello, World. it's 3.5% OK...", "É́a. Ñandú, naïve—.", "<|endoftext|> <|ENDOFTEXT|>x",
       "x" * 300 + ".", "a\x1cb .\x1c.   z y", "ΑΣ. ΣΑΣ, don'T we'LL", "١٢٣, 4., .5 ,,", "日本語。テキスト"]


@given(st.lists(st.integers(0, 300), max_size=3000), st.integers(0, 3000))
@settings(max_examples=60, deadline=None)
def test_round_trip_from_any_place(ids, first):
    ids = np.array(ids, np.uint32)
    table = rans.frequency_table(np.bincount(ids, minlength=301))
    data = rans.encode(ids, table)
    assert (rans.decode(data, table) == ids).all()
    assert (rans.decode(data, table, first, first + 9) == ids[first:first + 9]).all()


def test_later_checkpoint_and_damage():
    ids = np.random.default_rng(1).zipf(1.5, 1_200_000).clip(0, 9999).astype(np.uint32)
    table = rans.frequency_table(np.bincount(ids))
    data = rans.encode(ids, table)
    assert (rans.decode(data, table, 1_100_000, 1_100_050) == ids[1_100_000:1_100_050]).all()
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(data[:500] + bytes([data[500] ^ 1]) + data[501:], table)


def test_words_encode_as_whole_texts(spark):
    from tokenizers import Tokenizer

    json = tokenizer_file(spark, "word_bpe_49k.json")
    plain = Tokenizer.from_str(json)
    coded = WordEncoder(json).encode([t.encode() for t in ODD])
    assert [np.frombuffer(c, "<u4").tolist() for c in coded] == [plain.encode(t, add_special_tokens=False).ids for t in ODD]


def test_archive_of_odd_rows(spark, scratch):
    rows = [(7, "b a"), (3, None), (None, "z"), (5, ""), (5, ""), *((10 + i, t) for i, t in enumerate(ODD))]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_tokens int")
    json = tokenizer_file(spark, "word_bpe_49k.json")
    path = write_archive(documents, json, os.path.join(scratch, "a"), block_ids=8)
    found = sorted(read_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r["start"] for r in found] == [sum(x["n_tokens"] for x in found[:i]) for i in range(len(found))]
    assert next(r for r in found if r["doc_id"] == 3)["ids"] == np.array([2], "<u4").tobytes()


def test_empty_table(spark):
    assert archive_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Byte-pair encoding and token counts against the tokenizer library."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm import byte_pairs, token_counts

TEXTS = [None, "", " ", "word", "a" * 3000, " " * 500 + "x", "it's  the   end\r\n\t.", "x<|endoftext|> y<|endoftext|>", "Grüße, 漢字 😀 ²½",
         "\x00\x1c\x85\u200b"] + ["the same row"] * 3


@pytest.fixture(scope="module")
def path() -> str:
    return byte_pairs.tokenizer_file()


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def pairs(path) -> byte_pairs.BytePairs:
    return byte_pairs.BytePairs(byte_pairs.read_tokenizer(path))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n'stre019,.aAé<|>"), st.characters(codec="utf-8"))), max_size=6))
def test_any_text_encodes_as_the_library_does(pairs, library, texts):
    for text, ids in zip(texts, pairs.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert pairs.decode(ids) == text


def test_long_lists_of_positions_merge_as_short_ones(pairs, library):
    texts = [f"{a}{b}ing the {b}{a}tion" for a in "bcdfgh" for b in ("ea", "oo", "aaa", "ttt")] * 40
    for text, ids in zip(texts, pairs.encode([" ".join(texts)])):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(" ".join(texts), add_special_tokens=False).ids


def test_columns(spark, path, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n_tokens int, text string")
    docs = byte_pairs.encode_documents(docs.withColumn("copy", F.col("text")), path, "copy", "ids")
    assert docs.columns == ["n_tokens", "text", "ids"]
    rows = docs.select("n_tokens", "text", "ids", token_counts.token_count(spark, F.col("text"), path).alias("n"),
                       byte_pairs.round_trip(spark, F.col("text"), path).alias("trip"))
    rows = rows.withColumn("back", byte_pairs.decode_column(spark, F.col("ids"), path)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        expected = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == expected
        assert r["n"] == r["trip"]["n_tokens"] == len(expected)
        assert r["back"] == (r["text"] or "")
        assert r["trip"]["ids_sha256"] == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert r["trip"]["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()


def test_other_tokenizers_are_refused(path):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        byte_pairs.read_tokenizer(byte_pairs.tokenizer_file(name="word_bpe_49k.json"))


def test_document_tokens_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_counts.document_tokens(spark, str(tmp_path)).count() == 0
    assert byte_pairs.document_round_trip(spark, str(tmp_path)).count() == 0

"""Token counts and byte-level ids against the public tokenizer libraries."""

import os

import pandas as pd
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pawlytics.llm.byte_tokens import SPLIT_PATTERN, ByteCodec, decode, encode, encode_rows, round_trip_digests
from pawlytics.llm.memo import Memo
from pawlytics.llm.piece_tokens import PieceCounter, count_document_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
SIGNS = " \t\n\r\x1c\x85\xa0 　\x00aAzé'sdlvt012.,!<>|▁́世界🙂ⅷ½"
TEXTS = st.text(st.sampled_from(SIGNS) | st.characters(codec="utf-8"), max_size=80)
#: Made up for the tests.
ODD_TEXTS = [None, "", " ", "<s> </s> <|endoftext|>", "ab" * 30_000, " " * 5000 + "x", "don't  stop\n\n now", "don't  stop\n\n now"]


@pytest.fixture(scope="module")
def pieces():
    path = f"{FOLDER}/piece_bpe_32k.model"
    with open(path, "rb") as file:
        return PieceCounter(file.read()), sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec():
    with open(f"{FOLDER}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        own = ByteCodec(file.read())
    return own, tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_counts_equal_the_library(pieces, text):
    own, library = pieces
    assert own.count(text) == len(library.encode(text))


@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_ids_equal_the_library_and_round_trip(codec, text):
    own, library = codec
    ids = own.encode(text)
    assert ids == library.encode_ordinary(text)
    assert own.decode(ids) == text.encode()


def test_memo_keeps_results_right_when_it_overflows():
    memo = Memo(len, most=3, longest=4)
    for word in ["a", "bb", "ccc", "dddddd", "eeee", "a", "bb", "ff", "a"] * 3:
        assert memo[word] == len(word)
        memo.trim()
        assert len(memo) <= 3 and "dddddd" not in memo


def documents(spark, texts):
    rows = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("clashes"))


def test_document_token_counts(spark, pieces):
    rows = {r.doc_id: r for r in count_document_tokens(documents(spark, ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        expected = len(pieces[1].encode(text or ""))
        assert (rows[i].n_bytes, rows[i].n_tokens) == (len((text or "").encode()), expected)
        assert rows[i].over_limit == (expected > 4096)


def test_round_trip_digests_and_columns(spark, codec):
    import hashlib

    docs = documents(spark, ODD_TEXTS)
    for row in round_trip_digests(docs).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        ids = codec[1].encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    back = docs.select("text", decode(encode("text")).cast("string").alias("back"))
    assert back.where(~F.coalesce("text", F.lit("")).eqNullSafe(F.col("back"))).count() == 0


def test_empty_tables(spark):
    empty = documents(spark, ["a"]).limit(0)
    assert count_document_tokens(empty).count() == round_trip_digests(empty).count() == 0


def test_encoded_rows_keep_their_other_columns(spark, codec):
    """Large ids stay exact beside a missing one, and texts are encoded in several portions."""
    data = [(2**53 + 1, "one  text"), (None, None), (2**53 + 3, ""), (4, "é 12")]
    own = codec[0]
    rows = spark.createDataFrame(data, "doc_id long, text string").coalesce(1)
    found = encode_rows(rows, at_once=3).collect()
    assert [tuple(r) for r in found] == [(i, len(own.encode(t)), own.encode(t), True) for i, t in data]

"""Tests that encoding and decoding match the reference SentencePiece library."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from greenhorn.llm import merges, queries
from greenhorn.llm.pieces import PieceModel, decode_documents, encode_documents
from greenhorn.llm.tokenizer import resolve_vocabulary_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    prose,
    sha256,
    edge_case_text_strategy,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(resolve_vocabulary_path(queries.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(queries.PIECE_VOCABULARY))
    )


def encode_texts(model: PieceModel, texts: list[str]) -> list[list[int]]:
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets)[1:-1]]


@settings(max_examples=300)
@given(st.lists(edge_case_text_strategy, max_size=5))
def test_encode_matches_library(model, library, texts):
    assert encode_texts(model, texts) == [library.encode(text) for text in texts]


@settings(max_examples=300)
@given(
    st.lists(
        st.one_of(st.integers(0, 300), st.integers(0, 31_999), st.just(28_705)),
        max_size=8,
    )
)
def test_decode_matches_library(model, library, ids):
    decoded = model.decode(np.array(ids, np.int32), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [library.decode(ids) if ids else ""]


@pytest.mark.parametrize(
    "text",
    [
        "a" * 300_001,
        " " * 200_003 + "x",
        "ab" * 50_000,
        "-" * 70_001,
        "".join(random.Random(1).choices(["th", "e", "in", "er", "a", "tion"], k=4000)),
        prose(2, 100_000),
    ],
    ids=["one letter", "spaces", "two letters", "dashes", "syllables", "prose"],
)
def test_encodes_very_long_texts_and_words(model, library, text):
    assert encode_texts(model, [text]) == [library.encode(text)]


def test_merge_windows_expand_on_boundary_mismatch(library, monkeypatch):
    monkeypatch.setattr(merges, "WINDOW", 20)
    reloaded_model = PieceModel.load(resolve_vocabulary_path(queries.PIECE_VOCABULARY))
    texts = [
        "".join(random.Random(seed).choices(["inter", "national", "ation", "s"], k=40))
        for seed in range(30)
    ]
    assert encode_texts(reloaded_model, texts) == library.encode(texts)


def test_edge_case_rows_each_produce_one_output_row(table, model, library):
    encoded_df = encode_documents(
        table(EDGE_CASE_ROWS), model, add_begin=True, add_end=True
    )
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        encoded_df.withColumn("ids", col("ids").cast("string")),
        [(key, str(ids)) for key, ids in expected],
    )
    assert_same_rows(
        decode_documents(encoded_df, model),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected],
    )


def test_null_arrays_and_null_ids_decode_to_empty_strings(table, model):
    encoded_df = table(
        [(1, None), (2, []), (3, [None, 272, None])], "doc_id long, ids array<long>"
    )
    assert_same_rows(
        decode_documents(encoded_df, model), [(1, ""), (2, ""), (3, "the")]
    )


def test_rejects_out_of_vocabulary_id(model):
    with pytest.raises(ValueError, match="outside the vocabulary"):
        model.decode(np.array([32_000]), np.array([0, 1]))


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "unigram.model").write_bytes(b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="byte-pair"):
        PieceModel.load(tmp_path / "unigram.model")


def test_empty_input(table, model):
    assert decode_documents(encode_documents(table([]), model), model).collect() == []


def test_query_on_sample_data(spark, sample_dir, sample_sql, library):
    documents = sample_sql("SELECT doc_id, text FROM documents")
    encodings = [
        (doc_id, library.encode(text, add_eos=True)) for doc_id, text in documents
    ]
    expected = [
        (key, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for key, ids in encodings
    ]
    assert_same_rows(queries.sentencepiece_round_trip(spark, sample_dir), expected)

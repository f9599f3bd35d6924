"""Test that token counts match those from encoding each text without chunking."""

from __future__ import annotations

import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greenhorn.llm import queries
from greenhorn.llm.token_counts import count_tokens
from greenhorn.llm.tokenizer import TextTokenizer
from tests.llm.texts import (
    FRAGMENTS,
    EDGE_CASE_ROWS,
    assert_same_rows,
    prose,
    edge_case_text_strategy,
)


def encode_text(tokenizer: TextTokenizer, text: str | None) -> list[int]:
    return tokenizer.library.encode(text or "", add_special_tokens=False).ids


def compute_expected_counts(tokenizer: TextTokenizer, rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, len((text or "").encode()), len(encode_text(tokenizer, text)))
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def prefixing_tokenizer(byte_tokenizer) -> TextTokenizer:
    """Return a tokenizer that adds a prefix space, so its input cannot be split into segments."""
    definition = json.loads(byte_tokenizer.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    return TextTokenizer(json.dumps(definition))


@settings(max_examples=500)
@given(st.lists(edge_case_text_strategy, max_size=5))
def test_cached_segments_match_full_text_encoding(
    byte_tokenizer, word_tokenizer, prefixing_tokenizer, texts
):
    for tokenizer in (byte_tokenizer, word_tokenizer, prefixing_tokenizer):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == [
            encode_text(tokenizer, text) for text in texts
        ]


def test_merges_match_library_across_unicode_characters(byte_tokenizer, word_tokenizer):
    texts = [
        f"{letter} {letter * 3} the{letter}ing" for letter in map(chr, range(1, 0x500))
    ] + ["<|ENDOFTEXT|>"]
    for tokenizer, batch in product(
        (byte_tokenizer, word_tokenizer), (texts, texts[:-1])
    ):
        ids, offsets = tokenizer.encode(pa.array(batch))
        assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == [
            encode_text(tokenizer, text) for text in batch
        ]


@pytest.mark.parametrize(
    "name", ["byte_tokenizer", "word_tokenizer", "prefixing_tokenizer"]
)
def test_chunk_boundaries_do_not_affect_counts(request, table, scratch, name):
    tokenizer = request.getfixturevalue(name)
    rows = [
        (seed, "".join(random.Random(seed).choices(FRAGMENTS, k=20 * seed)))
        for seed in range(60)
    ]
    counts_df = count_tokens(
        table(rows), tokenizer, scratch, chunk_chars=140, overlap_chars=70
    )
    assert_same_rows(
        counts_df.drop("n_chunks"), compute_expected_counts(tokenizer, rows)
    )
    assert counts_df.filter("n_chunks > 10").count() > 30


def test_overlap_expands_to_span_long_words(table, scratch, byte_tokenizer):
    rows = [
        (1, prose(1, 3000)),
        (2, f"{prose(2, 3000)} {'x' * 400} {prose(3, 3000)}"),
        (3, "y" * 9000),
    ]
    counts_df = count_tokens(
        table(rows), byte_tokenizer, scratch, chunk_chars=256, overlap_chars=64
    )
    assert_same_rows(
        counts_df.drop("n_chunks"), compute_expected_counts(byte_tokenizer, rows)
    )
    chunk_counts = dict(counts_df.select("doc_id", "n_chunks").collect())
    assert chunk_counts[1] > chunk_counts[2] > chunk_counts[3] == 1


def test_edge_case_and_long_texts_each_return_one_row(table, scratch, byte_tokenizer):
    long_text = prose(4, 40_000)
    other_text = prose(5, 20_000)
    rows = [
        *EDGE_CASE_ROWS,
        (20, long_text),
        (20, long_text),
        (20, other_text),
        (None, long_text),
        (21, "語" * 20_000),
    ]
    counts_df = count_tokens(table(rows), byte_tokenizer, scratch)
    assert_same_rows(
        counts_df.drop("n_chunks"), compute_expected_counts(byte_tokenizer, rows)
    )


def test_empty_input_returns_no_rows(table, scratch, byte_tokenizer):
    assert count_tokens(table([]), byte_tokenizer, scratch).collect() == []


def test_rejects_overlap_above_half_chunk_size(table, scratch, byte_tokenizer):
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(
            table([]), byte_tokenizer, scratch, chunk_chars=100, overlap_chars=51
        )


def test_token_counts_on_sample_data(spark, sample_dir, sample_sql, byte_tokenizer):
    expected = compute_expected_counts(
        byte_tokenizer, sample_sql("SELECT doc_id, text FROM documents")
    )
    assert_same_rows(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 512) for row in expected],
    )

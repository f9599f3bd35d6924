"""Tests that sequence packing places each token exactly once, fills every window and groups related documents."""

from __future__ import annotations

import logging
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from greenhorn.llm import queries
from greenhorn.llm.batches import lengths_to_offsets
from greenhorn.llm.packing import Packing, assemble_sequences, pack_documents
from greenhorn.llm.packing.blocks import (
    MAX_SEEDS_PER_BLOCK,
    MAX_MATRIX_TERMS,
    SeedQueries,
)
from greenhorn.llm.packing.bm25 import SCORE_UNIT, CorpusStatistics, ShardIndex
from greenhorn.llm.packing.windows import NeighbourPage, fill_windows
from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, prose

EOS_TOKEN_ID = 2
TOPICS = [
    "river boat water fish lake shore wave sail harbour tide",
    "piano guitar melody chord rhythm drum song choir violin tempo",
    "bread butter flour sugar oven cake salt dough honey cream",
    "planet orbit comet star galaxy moon rocket solar lunar meteor",
]


def encode_with_eos(tokenizer, text: str | None) -> list[int]:
    return [
        *tokenizer.library.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def group_ordered_pieces(
    pieces: list, key_col: str, offset_col: str
) -> dict[int, list]:
    """Group pieces by document or sequence, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


def sequence_lengths(pieces: list) -> list[int]:
    return [
        sum(piece.length for piece in group)
        for group in group_ordered_pieces(pieces, "sequence_id", "offset").values()
    ]


def build_shard_index(documents: list, corpus_stats: CorpusStatistics) -> ShardIndex:
    return ShardIndex.of(
        np.concatenate(documents),
        lengths_to_offsets([len(doc) for doc in documents]),
        corpus_stats,
    )


def compute_score_matrix(index: ShardIndex) -> np.ndarray:
    seed_queries = SeedQueries.of(*index.terms_by_document())
    seeds = np.concatenate([block.seeds for block in seed_queries.blocks])
    return np.vstack(list(index.scores(seed_queries)))[np.argsort(seeds)] * SCORE_UNIT


def build_query_blocks(seeds: list) -> list:
    return SeedQueries.of(
        np.concatenate(seeds), lengths_to_offsets([len(seed) for seed in seeds])
    ).blocks


def brute_force_scores(documents: list[list[int]]) -> np.ndarray:
    """Compute reference BM25 scores with each document as the query. Per-term scores are rounded as in the index."""
    term_freqs = [Counter(doc) for doc in documents]
    avg_length = sum(map(len, documents)) / len(documents)
    doc_freqs = Counter(term for freqs in term_freqs for term in freqs)

    def score_term(term: int, tf: int, length: int) -> float:
        idf = math.log(
            1 + (len(documents) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            round(
                idf
                * tf
                * 2.2
                / (tf + 1.2 * (0.25 + 0.75 * length / avg_length))
                / SCORE_UNIT
            )
            * SCORE_UNIT
        )

    weights = [
        {term: score_term(term, tf, freqs.total()) for term, tf in freqs.items()}
        for freqs in term_freqs
    ]
    return np.array(
        [
            [sum(doc[term] for term in doc.keys() & query) for doc in weights]
            for query in term_freqs
        ]
    )


def test_scores_match_bm25_for_short_and_long_posting_lists():
    rng = np.random.default_rng(1)
    documents = [
        (rng.zipf(1.2, rng.integers(1, 60)) % 3000).tolist() for _ in range(400)
    ]
    doc_freqs = np.bincount([term for doc in documents for term in set(doc)])
    index = build_shard_index(
        documents, CorpusStatistics(len(documents), sum(map(len, documents)), doc_freqs)
    )
    assert np.array_equal(compute_score_matrix(index), brute_force_scores(documents))


def test_common_terms_beyond_matrix_limit_are_still_scored():
    rng = np.random.default_rng(2)
    documents = [
        rng.integers(3 * MAX_MATRIX_TERMS, size=3000).tolist() for _ in range(20)
    ]
    doc_freqs = np.bincount([term for doc in documents for term in set(doc)])
    index = build_shard_index(
        documents, CorpusStatistics(len(documents), sum(map(len, documents)), doc_freqs)
    )
    assert np.array_equal(compute_score_matrix(index), brute_force_scores(documents))


def test_blocks_group_seeds_by_shared_terms_and_exclude_other_terms():
    rng = np.random.default_rng(3)
    blocks = build_query_blocks(
        [
            rng.permutation(50)[:30] + 50 * (n % 2)
            for n in range(2 * MAX_SEEDS_PER_BLOCK)
        ]
    )
    assert [(len(set(block.seeds % 2)), len(block.lists)) for block in blocks] == [
        (1, 50),
        (1, 50),
    ]


def test_duplicate_seeds_are_split_into_bounded_blocks():
    sizes = [
        len(block.seeds)
        for block in build_query_blocks([[1, 2, 3]] * 5 * MAX_SEEDS_PER_BLOCK)
    ]
    assert sum(sizes) == 5 * MAX_SEEDS_PER_BLOCK and max(sizes) <= MAX_SEEDS_PER_BLOCK


def test_many_common_terms_score_higher_than_few_rare_terms():
    documents = [np.arange(100), np.arange(25), np.arange(25, 100)]
    scores = compute_score_matrix(
        build_shard_index(
            documents, CorpusStatistics(1000, 70_000, np.repeat([2, 3], [25, 75]))
        )
    )
    assert np.argsort(-scores[0]).tolist() == [0, 2, 1]


def test_fill_windows_retains_remainders_and_defers_seeds_with_exhausted_pages():
    pages = [
        NeighbourPage([(1, 3), (2, 15), (3, 2)], everything=False),
        NeighbourPage([(3, 2), (1, 3), (2, 15)], everything=False),
        NeighbourPage([(4, 9), (2, 15), (4, 9), (3, 2)], everything=True),
    ]
    actual = [
        (piece.sequence, piece.document, piece.length)
        for piece in fill_windows(pages, 0, Packing(window=8))
    ]
    assert actual == [
        (0, 1, 3),
        (0, 2, 5),
        (1, 2, 8),
        (2, 4, 8),
        (3, 4, 1),
        (3, 2, 2),
        (3, 3, 1),
        (4, 3, 1),
    ]


def test_edge_case_texts_are_packed_exactly_once_regardless_of_sharding(
    table, scratch, word_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        *[prose(2, 20)] * 150,
        *(prose(seed, seed) for seed in range(100)),
    ]
    rows = list(enumerate(texts))
    packing = Packing(window=96, shard_tokens=2000)
    pieces = pack_documents(
        table(rows), word_tokenizer, scratch, end_id=EOS_TOKEN_ID, packing=packing
    ).collect()

    pieces_by_doc = group_ordered_pieces(pieces, "doc_id", "start")
    for doc_id, text in rows:
        ids = encode_with_eos(word_tokenizer, text)
        assert (
            np.frombuffer(
                b"".join(piece.ids for piece in pieces_by_doc[doc_id]), "<u4"
            ).tolist()
            == ids
        )
        assert {piece.doc_tokens for piece in pieces_by_doc[doc_id]} == {len(ids)}
    assert set(sequence_lengths(pieces)) <= {96, 64, 32, 16, 8, 4, 2, 1}

    single_shard = Packing(window=96)
    repacked_df = pack_documents(
        table(rows[::-1]).repartition(5),
        word_tokenizer,
        scratch,
        end_id=EOS_TOKEN_ID,
        packing=single_shard,
    )
    assert sorted(repacked_df.collect()) == sorted(pieces)


@pytest.mark.parametrize("packing", [Packing(), Packing(shard_tokens=30)])
def test_packs_duplicate_rows_and_null_ids(table, scratch, word_tokenizer, packing):
    pieces_df = pack_documents(
        table(EDGE_CASE_ROWS),
        word_tokenizer,
        scratch,
        end_id=EOS_TOKEN_ID,
        packing=packing,
    )
    expected = defaultdict(int)
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(encode_with_eos(word_tokenizer, text))
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == expected


def test_adjacent_documents_in_window_share_topic(table, scratch, word_tokenizer):
    rows = [
        (
            n,
            " ".join(
                random.Random(n).choices([*TOPICS[n % 4].split(), "the", "of"], k=12)
            ),
        )
        for n in range(400)
    ]
    pieces = pack_documents(
        table(rows),
        word_tokenizer,
        scratch,
        end_id=EOS_TOKEN_ID,
        packing=Packing(window=64),
    ).collect()
    windows = group_ordered_pieces(pieces, "sequence_id", "offset").values()
    same_topic = [
        a.doc_id % 4 == b.doc_id % 4 for window in windows for a, b in pairwise(window)
    ]
    assert sum(same_topic) >= 0.95 * len(same_topic)


def test_batched_seeds_select_top_scoring_unused_neighbours(
    table, scratch, word_tokenizer, caplog
):
    caplog.set_level(logging.INFO, "greenhorn")
    rows = [(n, prose(n % 250, 10) if n < 300 else "") for n in range(400)]
    packing = Packing(window=128, shard_tokens=2000, seeds=24, neighbours=600)
    pieces = pack_documents(
        table(rows), word_tokenizer, scratch, end_id=EOS_TOKEN_ID, packing=packing
    ).collect()

    documents = [encode_with_eos(word_tokenizer, text) for _, text in rows]
    scores = brute_force_scores(documents)
    remaining = np.array([len(doc) for doc in documents])
    for _, (seed, *neighbours) in sorted(
        group_ordered_pieces(pieces, "sequence_id", "offset").items()
    )[: remaining.sum() // 128]:
        remaining[seed.doc_id] -= seed.length
        for piece in neighbours:
            assert (
                scores[seed.doc_id, piece.doc_id]
                == scores[seed.doc_id, remaining > 0].max()
            )
            remaining[piece.doc_id] -= piece.length
    assert remaining.min() == 0 and remaining.sum() < 128
    assert "round 3: " in caplog.text


@pytest.mark.parametrize(
    "words, tail",
    [(9, [320, EOS_TOKEN_ID]), (10, [320, 320, EOS_TOKEN_ID, 7, 7, 7, 7, 7])],
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    table, scratch, word_tokenizer, words, tail
):
    packing = Packing(window=8, split_tail=False)
    pieces_df = pack_documents(
        table([(1, "a " * words)]),
        word_tokenizer,
        scratch,
        end_id=EOS_TOKEN_ID,
        packing=packing,
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=7, window=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [320] * 8,
        tail,
    ]


def test_empty_input(table, scratch, word_tokenizer):
    assert (
        pack_documents(
            table([]), word_tokenizer, scratch, end_id=EOS_TOKEN_ID
        ).collect()
        == []
    )


def test_query_on_sample_data(spark, sample_dir, sample_sql, word_tokenizer):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = group_ordered_pieces(pieces, "doc_id", "start")
    for doc_id, text in sample_sql("SELECT doc_id, text FROM documents"):
        ids = np.array(encode_with_eos(word_tokenizer, text), "<u4")
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(ids)
        for piece in pieces_by_doc[doc_id]:
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : piece.start + piece.length]
            )
    lengths = sequence_lengths(pieces)
    assert all(length <= 4096 and length.bit_count() == 1 for length in lengths)
    assert len(lengths) <= sum(lengths) // 4096 + 12

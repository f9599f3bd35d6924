"""Test BM25 search against brute-force scoring of every query-document pair. All texts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from greenhorn.llm import queries, statements
from greenhorn.llm.search import Bm25, intervals, search_documents
from greenhorn.llm.search.intervals import PostingIndex
from tests.llm.texts import EDGE_CASE_ROWS, assert_same_rows, prose

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    docs: list[tuple], items: list[tuple], top: int, k1: int = 12, b: int = 25
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in docs
        if tokenize_terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def compute_bm25(query_terms: list[bytes], counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query_terms
            if term in counts
        )

    rows = []
    for item_id, text in items:
        hits = [
            (doc_id, score)
            for doc_id, counts in doc_term_counts
            if (score := compute_bm25(tokenize_terms(text), counts))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:top], 1)]
    return rows


def build_posting_lists(impacts: np.ndarray) -> PostingIndex:
    terms, documents = np.nonzero(impacts)
    return PostingIndex(terms, documents, impacts[terms, documents], impacts.shape[1])


@given(
    st.integers(0, 10**6),
    st.integers(1, 200),
    st.integers(1, 8),
    st.sampled_from([2, 4, 1000]),
    st.integers(1, 9),
)
def test_interval_pruning_returns_exact_top_k(seed, n_docs, top_k, levels, min_score):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(levels, size=(6, n_docs)) * (
        rng.random((6, n_docs)) < rng.random((6, 1))
    )
    terms = np.sort(rng.choice(6, rng.integers(1, 7), replace=False))
    weights = rng.integers(1, 4, len(terms))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(intervals, "CELLS_AT_ONCE", int(rng.choice([1, 20, 1000])))
        hits = build_posting_lists(impacts).best(terms, weights, top_k, min_score)

    scores = weights @ impacts[terms]
    top_docs = [
        document
        for document in np.argsort(-scores, kind="stable")[:top_k]
        if scores[document] >= min_score
    ]
    assert (hits.documents.tolist(), hits.scores.tolist()) == (
        top_docs,
        scores[top_docs].tolist(),
    )


@pytest.mark.parametrize("levels", [2, 1000], ids=["copies", "distinct"])
def test_pruning_skips_most_documents(monkeypatch, levels):
    impacts = np.random.default_rng(1).integers(1, levels, size=(2, 50_000))
    scored_docs = []

    def merge_spy(hits, new_hits, top_k, original_merge=intervals._merged):
        scored_docs.extend(new_hits.documents)
        return original_merge(hits, new_hits, top_k)

    monkeypatch.setattr(intervals, "_merged", merge_spy)
    build_posting_lists(impacts).best(np.arange(2), np.array([20, 1]), 10)
    assert len(set(scored_docs)) == len(scored_docs) < 2_500


@pytest.mark.parametrize(
    "division",
    [{}, {"block_bytes": 900, "shard_postings": 200}],
    ids=["whole", "divided"],
)
def test_edge_case_documents_and_items_match_brute_force(table, scratch, division):
    docs = [
        *EDGE_CASE_ROWS,
        (50, prose(1, 60_000)),
        *((n, prose(n % 30, 25)) for n in range(400, 100, -1)),
    ]
    items = [
        *EDGE_CASE_ROWS,
        (20, prose(3, 25)),
        (21, "the THE the, of"),
        (22, "nowhere"),
        (23, prose(2, 400)),
    ]
    hits_df = search_documents(
        table(docs), table(items, ITEMS_SCHEMA), scratch, top=7, **division
    )
    assert hits_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(hits_df, brute_force_search(docs, items, top=7))


def test_custom_bm25_parameters_and_zero_idf_term(table, scratch):
    docs = [(n, "all " + "some " * (n % 3)) for n in range(600)]
    items = [(1, "all"), (2, "all some")]
    hits_df = search_documents(
        table(docs), table(items, ITEMS_SCHEMA), scratch, top=3, model=Bm25(20, 100)
    )
    assert {row.item_id for row in hits_df.collect()} == {2}
    assert_same_rows(hits_df, brute_force_search(docs, items, top=3, k1=20, b=100))


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "?")], [(1, "!")])]
)
def test_input_without_terms_returns_no_rows(table, scratch, docs, items):
    assert (
        search_documents(table(docs), table(items, ITEMS_SCHEMA), scratch).collect()
        == []
    )


def test_benchmark_matches_on_sample_data(spark, sample_dir, sample_sql):
    assert_same_rows(
        queries.benchmark_matches(spark, sample_dir),
        sample_sql(statements.BENCHMARK_MATCHES_SQL),
    )

"""Tests that the similarity join finds exactly the same pairs and clusters as a brute-force comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greenhorn.llm import queries, statements
from greenhorn.llm.batches import lengths_to_offsets
from greenhorn.llm.jaccard import Similarity, near_duplicate_groups, similar_pairs
from greenhorn.llm.jaccard.bitmaps import bitmap_of, folded
from greenhorn.llm.jaccard.components import connected_components
from greenhorn.llm.jaccard.divide_skip import InvertedIndex
from greenhorn.sources.scratch import Scratch
from tests.llm.texts import EDGE_CASE_TEXTS, assert_same_rows, prose, words


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(b"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_pairs(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    sets = sorted((doc_id, shingles(text, similarity.words)) for doc_id, text in rows)
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(sets, 2)
        if not x.isdisjoint(y)
    )
    return [pair for pair in pairs if 100 * pair[2] >= similarity.percent * pair[3]]


def find_connected_components(nodes: list[int], edges: list[tuple]) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    components = find_connected_components(
        [doc_id for doc_id, _ in rows], brute_force_pairs(rows, similarity)
    )
    return [
        (doc_id, len(shingles(text, similarity.words)), components[doc_id])
        for doc_id, text in rows
    ]


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate randomly edited text variants near the similarity threshold, many sharing a common passage."""
    rng = random.Random(seed)
    texts = []
    shared_passage = words(0, 30)
    for group_id, size in enumerate([130, 40, 9, 3, 2, 2, *[1] * 40]):
        variants = [
            words(1000 * seed + group_id + 1, rng.randint(3, 110))
            + shared_passage * (group_id % 2 == 0)
        ]
        while len(variants) < size:
            variant = list(rng.choice(variants[:1] if rng.random() < 0.7 else variants))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 2)] = words(
                    rng.randrange(50), rng.randint(0, 3)
                )
            variants.append(variant)
        texts += variants
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def make_template_pages(num_pages: int) -> list[tuple]:
    """Generate 300-word pages that fill 10 of a template's 60 slots. Every tenth page is a near-duplicate."""
    rng, filled_slots = random.Random(1), []
    for page in range(num_pages):
        filled_slots.append(
            {
                *(
                    rng.sample(range(60), 10)
                    if page % 10 < 9
                    else rng.choice(filled_slots)
                )
            }
        )
    texts = (
        [f"filled{i}" if i / 5 in slots else f"fixed{i}" for i in range(299)]
        for slots in filled_slots
    )
    return [(page, " ".join([*text, f"page{page}"])) for page, text in enumerate(texts)]


@settings(max_examples=200)
@given(*[st.sets(st.integers(-(2**63), 2**63 - 1), max_size=150)] * 3)
def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference(
    shared, left_extra, right_extra
):
    left = shared | left_extra
    right = shared | right_extra
    left_bitmap, right_bitmap = folded(
        [bitmap_of(np.array(list(values), np.int64)) for values in (left, right)]
    )
    assert np.bitwise_count(left_bitmap ^ right_bitmap).sum() <= len(left ^ right)


def test_template_pages_are_replicated_only_to_candidate_tiles(
    table, scratch, monkeypatch
):
    replica_counts = []

    def spy_keep(scratch_dir, rows, purpose, original_keep=Scratch.keep):
        materialized_df = original_keep(scratch_dir, rows, purpose)
        if purpose == "seats":
            replica_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    rows = make_template_pages(500)
    similarity = Similarity(4, 85)
    groups_df = near_duplicate_groups(
        table(rows), scratch, similarity, tile_shingles=3_000
    )

    assert_same_rows(groups_df, brute_force_clusters(rows, similarity))
    _, cross_tile_replicas = replica_counts
    assert 0 < cross_tile_replicas < 2 * len(rows)


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=2, max_size=12),
    st.integers(1, 12),
)
def test_index_search_finds_sets_meeting_min_overlap(sets, min_overlap):
    index = InvertedIndex(
        np.array([x for s in sets for x in s]),
        lengths_to_offsets([len(s) for s in sets]),
    )
    overlaps = [(set_id, len(sets[0] & sets[set_id])) for set_id in range(1, len(sets))]
    matches = index.search(0, min_overlap, np.arange(len(sets)) > 0)
    assert list(matches) == [
        (set_id, overlap) for set_id, overlap in overlaps if overlap >= min_overlap
    ]


@pytest.mark.parametrize(
    "seed, similarity, tile_shingles",
    [
        (1, Similarity(), 400_000),
        (2, Similarity(4, 85), 8_000),
        (3, Similarity(2, 60), 20_000),
    ],
)
def test_groups_match_brute_force_with_and_without_tiling(
    table, scratch, seed, similarity, tile_shingles
):
    rows = make_near_duplicates(seed)
    groups_df = near_duplicate_groups(
        table(rows), scratch, similarity, tile_shingles=tile_shingles
    )
    assert_same_rows(groups_df, brute_force_clusters(rows, similarity))


def test_finds_all_similar_pairs_of_distinct_texts(table, scratch):
    rows = make_near_duplicates(4)
    similarity = Similarity(4, 85)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    pairs_df, text_ids_df = similar_pairs(
        table(rows), scratch, similarity, tile_shingles=15_000
    )
    assert_same_rows(
        pairs_df,
        brute_force_pairs(
            [(doc_id, text) for text, doc_id in min_id_by_text.items()], similarity
        ),
    )
    assert_same_rows(
        text_ids_df, [(doc_id, min_id_by_text[text]) for doc_id, text in rows]
    )


def test_edge_case_texts_and_threshold_boundary(table, scratch):
    tokens = [f"w{n}" for n in range(24)]
    long_text = prose(1, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\twords",
        "É",
        "é",
        "a b c",
        "a b c c",
        long_text,
        long_text + " and more",
    ]
    texts += [" ".join(tokens[:23]), " ".join(tokens[:20]), "x " * 9, "X " * 4]
    texts += [" ".join(reversed(tokens)), " ".join(reversed(tokens[:20]))]
    rows = list(enumerate(texts))
    similarity = Similarity(4, 85)
    assert_same_rows(
        near_duplicate_groups(table(rows), scratch, similarity),
        brute_force_clusters(rows, similarity),
    )


def test_duplicate_and_null_ids(table, scratch):
    first, second, third = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("abc", (54, 64, 24))
    )
    rows = [
        (5, first),
        (5, first),
        (5, second),
        (1, first + " x"),
        (9, second + " y"),
        (None, first),
        (None, third),
    ]
    expected = [
        *[(5, 60, 1)] * 3,
        (1, 51, 1),
        (9, 61, 1),
        (None, 60, 1),
        (None, 50, None),
    ]
    assert_same_rows(near_duplicate_groups(table(rows), scratch), expected)


def test_connected_components_on_long_paths_and_large_star(table, scratch):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(300, 360)),
        *((2000, n) for n in range(1000, 1900)),
    ]
    components_df = connected_components(
        table(edges, "doc_id long, other_id long"), scratch
    )
    assert_same_rows(
        components_df,
        find_connected_components(
            [node for edge in edges for node in edge], edges
        ).items(),
    )


def test_empty_input(table, scratch):
    assert near_duplicate_groups(table([]), scratch).collect() == []


def test_query_on_sample_data(spark, sample_dir, sample_sql):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        sample_sql(statements.NEAR_DUPLICATES_SQL),
    )

"""Tests that merge-tree deduplication produces the same groups as a plain group-by on text."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, lower, overlay

from greenhorn.llm import exact_dedup, queries, statements
from greenhorn.llm.exact_dedup import FingerprintCollision, duplicate_groups
from tests.llm.texts import EDGE_CASE_ROWS, assert_same_rows, prose, sha256


def reference_dedup(rows: list[tuple], choose) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: choose((x for x in ids if x is not None), default=None)
        for text, ids in groups.items()
    }
    return [
        (doc_id, keep_ids[text], len(ids), doc_id == keep_ids[text], sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_case_rows_and_boundary_ids(table, scratch, keep, choose):
    long_text = prose(1, 200_000)
    rows = [
        *EDGE_CASE_ROWS,
        (2**63 - 1, "edge"),
        (-(2**63), "edge"),
        (None, "edge"),
        (None, "no id"),
    ]
    rows += [(30, long_text), (31, long_text), (32, long_text + " "), (33, "One")]
    assert_same_rows(
        duplicate_groups(table(rows), scratch, keep=keep), reference_dedup(rows, choose)
    )


@pytest.mark.parametrize("fan_in", [2, 8])
def test_deep_merge_tree_with_skewed_data(table, scratch, monkeypatch, fan_in):
    monkeypatch.setattr(exact_dedup, "ENTRIES_PER_NODE", 50)
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 1700}")
        for doc_id in range(6000)
    ]
    assert_same_rows(
        duplicate_groups(table(rows), scratch, fan_in=fan_in),
        reference_dedup(rows, min),
    )


def test_fingerprint_distinguishes_texts_with_colliding_digests(
    table, scratch, monkeypatch
):
    original_fn = exact_dedup.fingerprint
    monkeypatch.setattr(
        exact_dedup,
        "fingerprint",
        lambda text: overlay(original_fn(text), lit(bytes(32)), 1),
    )
    groups_df = duplicate_groups(table([(1, "a"), (2, "b"), (3, "a")]), scratch)
    assert_same_rows(groups_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_raises_on_fingerprint_collision(table, scratch, monkeypatch):
    original_fn = exact_dedup.fingerprint
    monkeypatch.setattr(
        exact_dedup, "fingerprint", lambda text: original_fn(lower(text))
    )
    with pytest.raises(FingerprintCollision):
        duplicate_groups(table([(1, "a"), (2, "A")]), scratch)


def test_empty_input(table, scratch):
    assert duplicate_groups(table([]), scratch).collect() == []


def test_query_on_sample_data(spark, sample_dir, sample_sql):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        sample_sql(statements.EXACT_DUPLICATES_SQL),
    )

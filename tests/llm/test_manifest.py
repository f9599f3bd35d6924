"""Tests the manifest against a reference Merkle tree, and audits of modified rows. All texts are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from greenhorn.llm import queries
from greenhorn.llm.documents import read_table
from greenhorn.llm.manifest import Manifest, TreeShape
from greenhorn.llm.manifest.witnesses import MerkleAccumulator
from tests.llm.merkle import compute_root, hash_leaf, build_proofs, build_tree
from tests.llm.texts import EDGE_CASE_ROWS, assert_same_rows, prose, sha256

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def normalize_proofs(proofs) -> Counter:
    return Counter((*proof[:4], tuple(map(tuple, proof[4]))) for proof in proofs)


@given(st.integers(1, 90), st.integers(2, 9))
def test_accumulator_witnesses_match_reference_tree(size, arity):
    digests = [sha256(str(i)) for i in range(size)]
    tree = MerkleAccumulator.over(
        digests, arity, TreeShape(arity, block_levels=7).levels_over(size)
    )
    actual = tree.witnesses(np.arange(size), [{"left": "a", "right": "b"}]).to_pylist()

    root, witnesses = build_tree(digests, arity)
    assert tree.root == root
    assert [[tuple(step.values()) for step in path] for path in actual] == [
        [*path, ("a", "b")] for path in witnesses
    ]


def test_edge_case_rows_in_multi_tier_trees(table, scratch):
    # With four nodes per block, the groups span one, two and four tiers. Their keys sort differently in UTF-16.
    group_sizes = {None: 5, "": 1, "a": 4, "B": 16, "ab": 17, "Ａ": 2, "\U00010000": 65}
    rows = [
        (1000 - 7 * n, "s", lang, n, f"text {n}")
        for lang, size in group_sizes.items()
        for n in range(size)
    ]
    rows += [
        (doc_id, None, "odd", None, text)
        for doc_id, text in [*EDGE_CASE_ROWS, (-3, prose(1, 100_000))]
    ]

    manifest = Manifest.of(
        table(rows, DOCUMENTS_SCHEMA), scratch, shape=TreeShape(arity=2, block_levels=2)
    )

    expected = build_proofs(rows, arity=2)
    assert normalize_proofs(manifest.proofs().collect()) == normalize_proofs(expected)
    assert manifest.root() == expected[0][3]


def test_audit_distinguishes_unchanged_modified_and_unknown_rows(table, scratch):
    texts = [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "d"),
        (5, "e"),
        (5, "f"),
        (6, "g"),
        (None, "h"),
    ]
    original_rows = [(doc_id, "s", "en", 1, text) for doc_id, text in texts]
    unchanged = [original_rows[0], original_rows[0], original_rows[4], original_rows[7]]
    modified = {
        (2, "s", "en", 1, "B"): original_rows[1],
        (3, "s", "en", 1, ""): original_rows[2],
        (4, "s", "de", 1, "d"): original_rows[3],
        (5, "s", "en", 1, "F"): original_rows[5],
    }
    manifest = Manifest.of(
        table(original_rows, DOCUMENTS_SCHEMA),
        scratch,
        shape=TreeShape(arity=3, block_levels=1),
    )

    audit_df = manifest.audit(
        table([*unchanged, *modified, (9, "s", "en", 1, "a")], DOCUMENTS_SCHEMA),
        scratch,
    )

    proofs = {
        leaf: (root, witness)
        for _, leaf, _, root, witness in build_proofs(original_rows, arity=3)
    }
    expected = [
        (row[0], hash_leaf(*row), proofs[hash_leaf(*row)][0], True) for row in unchanged
    ]
    for row, original in modified.items():
        expected.append(
            (
                row[0],
                hash_leaf(*original),
                compute_root(hash_leaf(*row), proofs[hash_leaf(*original)][1]),
                False,
            )
        )
    assert_same_rows(
        audit_df.select("doc_id", "leaf", "folded_root", "verified"),
        [*expected, (9, None, None, False)],
    )


def test_single_leaf_is_root(table, scratch):
    row = (1, "s", "en", 1, "é")
    leaf = sha256("1:11:s2:en1:12:é")
    assert Manifest.of(table([row], DOCUMENTS_SCHEMA), scratch).proofs().collect() == [
        (1, leaf, leaf, leaf, [])
    ]


def test_empty_manifest_has_no_root_and_verifies_no_rows(table, scratch):
    manifest = Manifest.of(table([], DOCUMENTS_SCHEMA), scratch)
    assert manifest.root() is None
    audit_df = manifest.audit(
        table([(1, "s", "en", 1, "a")], DOCUMENTS_SCHEMA), scratch
    )
    assert_same_rows(audit_df.select("doc_id", "verified"), [(1, False)])


def test_rejects_arity_below_two():
    with pytest.raises(ValueError, match="at least two nodes"):
        TreeShape(arity=1)


def test_audit_digests_on_sample_data(spark, sample_dir, sample_sql):
    docs_df = read_table(spark, sample_dir, "documents")
    proofs = build_proofs(
        sample_sql("SELECT doc_id, source, lang, n_chars, text FROM documents")
    )
    expected = [
        (*proof[:4], sha256("".join(map("".join, proof[4]))), proof[3], True)
        for proof in proofs
    ]
    assert_same_rows(queries.audit_digests(docs_df, docs_df), expected)

"""A single-machine reference Merkle tree, built level by level. It shares no code with the library."""

from __future__ import annotations

from collections import defaultdict

from tests.llm.texts import sha256

Witness = list[tuple[str, str]]


def hash_leaf(doc_id, source, lang, n_chars, text) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def compute_root(leaf: str, witness: Witness) -> str:
    for left, right in witness:
        leaf = sha256(left + leaf + right)
    return leaf


def build_tree(nodes: list[str], arity: int) -> tuple[str, list[Witness]]:
    """Return the root hash and the witness (inclusion proof) for each input node."""
    witnesses, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for witness, position in zip(witnesses, positions):
            siblings, offset = groups[position // arity], position % arity
            witness.append(
                ("".join(siblings[:offset]), "".join(siblings[offset + 1 :]))
            )
        nodes, positions = [sha256("".join(siblings)) for siblings in groups], [
            position // arity for position in positions
        ]
    return nodes[0], witnesses


def build_proofs(rows: list[tuple], arity: int = 8) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, witness)`` for each ``(doc_id, source, lang, n_chars, text)`` row."""
    leaves_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(*row))
    ):
        leaves_by_lang[row[2]].append((row[0], hash_leaf(*row)))
    langs = sorted(
        leaves_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        build_tree([leaf for _, leaf in leaves_by_lang[lang]], arity) for lang in langs
    ]
    root, subroot_witnesses = build_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (*leaf_entry, subroot, root, leaf_witness + subroot_witness)
        for lang, (subroot, leaf_witnesses), subroot_witness in zip(
            langs, subtrees, subroot_witnesses
        )
        for leaf_entry, leaf_witness in zip(leaves_by_lang[lang], leaf_witnesses)
    ]

"""Batch seed queries with similar terms into blocks, so that widely shared posting lists are processed only once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from greenhorn.llm.batches import offsets_to_row_indices

# A block scores a term from the dense matrix if more than this fraction of its (seed, document) pairs share the term.
DENSE_TERM_FRACTION = 1 / 600
# Maximum number of rows in the dense matrix. All other terms are scored by traversing their posting lists.
MAX_MATRIX_TERMS = 2048
MAX_SEEDS_PER_BLOCK = 384
# Number of most frequent terms used to cluster the seeds. It has no effect on scores.
MAX_CLUSTERING_TERMS = 768
POWER_ITERATIONS = 6


class QueryBlock(NamedTuple):
    """A block of ``seeds`` that are scored together.

    ``lists`` holds the dense matrix rows the block uses, and ``asks`` flags which of them each seed queries. The
    remaining sparse ``terms`` are paired with their seed's index within the block in ``askers``.
    """

    seeds: np.ndarray
    lists: np.ndarray
    asks: np.ndarray
    askers: np.ndarray
    terms: np.ndarray


class SeedQueries(NamedTuple):
    """Seed queries grouped into ``blocks``, and the ``matrix_terms`` whose posting lists each shard densifies."""

    matrix_terms: np.ndarray
    blocks: list[QueryBlock]

    @classmethod
    def of(cls, terms: np.ndarray, offsets: np.ndarray) -> SeedQueries:
        """Build query blocks from the seeds' distinct ``terms``, given as a flat array with ``offsets``."""
        top_terms, columns, incidence = _build_incidence_matrix(terms, offsets)
        block_ids = _cluster_seeds(
            incidence[:, :MAX_CLUSTERING_TERMS].astype(np.float32)
        )
        seeds_by_block = [
            np.flatnonzero(block_ids == block_id)
            for block_id in range(block_ids.max() + 1)
        ]
        is_dense = (
            np.array([incidence[seeds].mean(axis=0) for seeds in seeds_by_block])
            * incidence.mean(axis=0)
            > DENSE_TERM_FRACTION
        )
        dense_columns = np.flatnonzero(is_dense.any(axis=0))
        seed_indices = offsets_to_row_indices(offsets)
        is_sparse = ~is_dense[block_ids[seed_indices], columns]
        seed_indices = seed_indices[is_sparse]
        terms = terms[is_sparse]

        blocks = []
        for block_id, (seeds, dense_mask) in enumerate(zip(seeds_by_block, is_dense)):
            in_block = block_ids[seed_indices] == block_id
            matrix_rows = np.flatnonzero(dense_mask[dense_columns])
            block_incidence = incidence[seeds].compress(dense_mask, axis=1)
            blocks.append(
                QueryBlock(
                    seeds,
                    matrix_rows,
                    block_incidence,
                    np.searchsorted(seeds, seed_indices[in_block]),
                    terms[in_block],
                )
            )
        return cls(top_terms[dense_columns], blocks)


def _cluster_seeds(vectors: np.ndarray) -> np.ndarray:
    """Assign each seed a block id by repeatedly splitting oversized clusters along their first principal component."""
    block_ids = np.empty(len(vectors), np.int32)
    pending = [np.arange(len(vectors))]
    num_blocks = 0
    while pending:
        if len(seeds := pending.pop()) <= MAX_SEEDS_PER_BLOCK:
            block_ids[seeds], num_blocks = num_blocks, num_blocks + 1
            continue
        projections = _principal_component(vectors[seeds])
        split_index = np.clip(
            np.count_nonzero(projections < 0), len(seeds) // 8, len(seeds) * 7 // 8
        )
        pending += np.split(seeds[np.argsort(projections)], [split_index])
    return block_ids


def _principal_component(vectors: np.ndarray) -> np.ndarray:
    """Project the vectors onto their first principal component, estimated by power iteration.

    Uses ``einsum`` because, unlike a matrix product, it starts no threads on the driver.
    """
    centered = vectors - vectors.mean(axis=0)
    projections = np.eye(1, len(vectors), dtype=vectors.dtype)[0]
    for _ in range(POWER_ITERATIONS):
        projections = np.einsum(
            "st,t",
            centered,
            np.einsum("st,s", centered, projections / (np.abs(projections).max() or 1)),
        )
    return projections


def _build_incidence_matrix(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the most frequent terms, the column of each input term, and the seed-by-term incidence matrix.

    All less frequent terms map to a final, all-false column.
    """
    seed_counts = np.bincount(terms)
    top_terms = np.argsort(-seed_counts, kind="stable")[
        : min(MAX_MATRIX_TERMS, np.count_nonzero(seed_counts))
    ]
    term_to_column = np.full(len(seed_counts), len(top_terms))
    term_to_column[top_terms] = np.arange(len(top_terms))
    columns = term_to_column[terms]
    incidence = np.zeros((len(offsets) - 1, len(top_terms) + 1), bool)
    incidence[offsets_to_row_indices(offsets), columns] = True
    incidence[:, -1] = False
    return top_terms, columns, incidence

"""Top-k retrieval within one shard, using best-first branch and bound over document intervals.

An interval's score upper bound is the weighted sum of each query term's maximum impact in that interval. A sparse table
returns each maximum in constant time. The intervals with the highest bounds are split at a pivot, the document with the
largest weighted impact, which is fully scored. The search stops when no remaining interval can enter the top k.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from greenhorn.llm.batches import mix64

# Batch size limit: the number of intervals split per iteration times the number of query terms.
CELLS_AT_ONCE = 1 << 14
TIE_BITS = 32


class Hits(NamedTuple):
    """Shard-local document indices and their scores, in descending score order."""

    documents: np.ndarray
    scores: np.ndarray


class PostingIndex:
    """Concatenated posting lists, each sorted by document, with a sparse table for range maximum queries.

    Row ``k`` of the table holds the highest impact rank among the ``2 ** k`` postings starting at each position. A
    queried range never spans posting lists, so each list has its own table columns. Impact ties are broken by hash, so
    a run of duplicate documents is split near its middle.
    """

    def __init__(
        self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, size: int
    ):
        self.size = size
        keys = terms.astype(np.int64) * size + documents
        order = np.argsort(keys)
        # Append a zero-impact sentinel posting to return for empty ranges.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._impacts = np.append(impacts[order], 0)
        tiebreakers = mix64(self._keys.view(np.uint64)) >> np.uint64(64 - TIE_BITS)
        self._by_strength = np.argsort(
            self._impacts << TIE_BITS | tiebreakers.view(np.int64)
        )
        max_list_length = int(np.bincount(terms).max(initial=1))
        self._table = np.zeros(
            (max_list_length.bit_length(), len(self._keys)), np.int32
        )
        self._table[0, self._by_strength] = np.arange(len(self._keys))
        for level, (prev_row, row) in enumerate(zip(self._table, self._table[1:])):
            np.maximum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=row[: -(1 << level)],
            )

    def strongest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each range's highest-impact posting (-1 if empty), using two overlapping sparse table entries."""
        levels = np.frexp(np.maximum(ends - starts, 1))[1] - 1
        ranks = np.maximum(
            self._table[levels, starts], self._table[levels, ends - (1 << levels)]
        )
        return np.where(starts < ends, self._by_strength[ranks], -1)

    def best(
        self, terms: np.ndarray, weights: np.ndarray, count: int, least: int = 1
    ) -> Hits:
        """Return the top ``count`` documents with a score of at least ``least``. Ties go to the lower index."""
        base_keys = terms.astype(np.int64)[:, None] * self.size
        weights = weights[:, None]
        hits, batch_size = Hits(*np.empty((2, 0), np.int64)), max(
            CELLS_AT_ONCE // len(terms), 1
        )
        full_interval = np.array([[0], [self.size]])
        frontier = self._bounded(
            full_interval,
            *self._keys.searchsorted(base_keys + full_interval[:, None]),
            weights,
        )
        while (
            frontier := frontier[
                :, _can_enter_top_k(frontier[0], frontier[2], hits, count, least)
            ]
        ).size:
            in_batch = np.ones(frontier.shape[1], bool)
            if len(in_batch) > batch_size:
                in_batch[np.argpartition(-frontier[0], batch_size)[batch_size:]] = False
            batch = frontier[:, in_batch]
            frontier = frontier[:, ~in_batch]
            _, pivots, lows, highs = batch[:, np.argsort(batch[1])]

            starts, pivot_idx, ends = (
                self._keys.searchsorted(base_keys + docs)
                for docs in (lows, pivots, highs)
            )
            has_term = self._keys[pivot_idx] == base_keys + pivots
            hits = _merged(
                hits,
                Hits(
                    pivots, (self._impacts[pivot_idx] * has_term * weights).sum(axis=0)
                ),
                count,
            )
            left = self._bounded(np.array([lows, pivots]), starts, pivot_idx, weights)
            right = self._bounded(
                np.array([pivots + 1, highs]), pivot_idx + has_term, ends, weights
            )
            frontier = np.hstack([frontier, left, right])
        return Hits(*(column[hits.scores >= least] for column in hits))

    def _bounded(
        self,
        intervals: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return one column per interval: score upper bound, pivot document, first document and exclusive end."""
        postings = self.strongest(starts, ends)
        term_bounds = self._impacts[postings] * weights
        pivots = (
            self._keys[
                postings[term_bounds.argmax(axis=0), np.arange(term_bounds.shape[1])]
            ]
            % self.size
        )
        return np.vstack([term_bounds.sum(axis=0), pivots, intervals])


def _can_enter_top_k(
    bounds: np.ndarray, first_docs: np.ndarray, hits: Hits, count: int, least: int
) -> np.ndarray:
    """Return a mask of the intervals that could improve ``hits``, given their upper bounds and first documents."""
    if len(hits.scores) < count or hits.scores[-1] < least:
        return bounds >= least
    return bounds >= hits.scores[-1] + (first_docs > hits.documents[-1])


def _merged(first: Hits, second: Hits, count: int) -> Hits:
    documents, scores = np.hstack([first, second])
    top_indices = np.lexsort((documents, -scores))[:count]
    return Hits(documents[top_indices], scores[top_indices])

"""DivideSkip T-occurrence search over the inverted index of one cell (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from greenhorn.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from greenhorn.llm.jaccard.shingles import Similarity

# Coefficient from the paper that controls how many posting lists are probed rather than merged.
MU = 0.0085
LINK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "other_id": pa.int64(),
        "intersection": pa.int64(),
        "union": pa.int64(),
    }
)


class InvertedIndex:
    """Maps each shingle to its posting list: the sorted indices of the sets that contain it."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        self._sets = len(offsets) - 1
        _, self._lists_of_sets, self._lengths = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self._starts = lengths_to_offsets(self._lengths)
        set_indices = offsets_to_row_indices(offsets)
        self._keys = np.sort(self._lists_of_sets * self._sets + set_indices)
        self._postings = memoryview(self._keys % self._sets)
        self.shared = np.bincount(
            set_indices[self._lengths[self._lists_of_sets] > 1], minlength=self._sets
        )

    def search(
        self, query: int, min_overlap: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(index, overlap)`` for sets in ``candidate_mask`` sharing at least ``min_overlap`` shingles with ``query``.

        Short posting lists are merged to generate candidates, which are then probed in the long lists by binary search.
        The caller may clear entries of ``candidate_mask`` between results, and the merge then skips those sets.
        """
        list_ids = self._lists_of_sets[self._offsets[query] : self._offsets[query + 1]]
        list_ids = list_ids[self._lengths[list_ids] > 1]
        if len(list_ids) < min_overlap:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        num_long = min(
            min_overlap - 1,
            int(min_overlap / (MU * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        long_keys = np.sort(list_ids[:num_long]) * self._sets
        for candidate, count in self._merge_skip(
            list_ids[num_long:], min_overlap - num_long, candidate_mask
        ):
            probes = long_keys + candidate
            count += np.count_nonzero(
                self._keys.take(np.searchsorted(self._keys, probes), mode="clip")
                == probes
            )
            if count >= min_overlap:
                yield candidate, count

    def _merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Merge posting lists with a min-heap, skipping sets that cannot appear in at least ``min_overlap`` of them."""
        postings = self._postings
        spans = zip(
            self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
        )
        heap = [(postings[pos], pos, end) for pos, end in spans]
        heapify(heap)
        while len(heap) >= min_overlap:
            candidate, popped = heap[0][0], []
            while heap and heap[0][0] == candidate:
                popped.append(heappop(heap))
            if len(popped) >= min_overlap:
                if candidate_mask[candidate]:
                    yield candidate, len(popped)
                target = candidate + 1
            else:
                popped += [heappop(heap) for _ in range(min_overlap - 1 - len(popped))]
                target = heap[0][0]
            if not candidate_mask[target:].any():
                return
            target += int(candidate_mask[target:].argmax())
            while heap and heap[0][0] < target:
                popped.append(heappop(heap))
            for _, pos, end in popped:
                if (pos := bisect_left(postings, target, pos, end)) < end:
                    heappush(heap, (postings[pos], pos, end))


def search_cell(cell: pa.Table, similarity: Similarity, all_pairs: bool) -> pa.Table:
    """Find the matching pairs in a cell: within the tile for a single-tile cell, otherwise across its two tiles.

    Each member is queried once against the indexed members that precede it. Unless ``all_pairs`` is set, members of
    the same ``component`` are not compared, and each match merges two components. Members are sorted by descending
    ``typicality``, so in a cluster of near-duplicates a query usually finishes after one match.
    """
    cell = cell.sort_by(
        [
            ("indexed", "descending"),
            ("typicality", "descending"),
            ("doc_id", "ascending"),
        ]
    )
    ids, sizes, tiles, indexed = (
        cell[name].to_numpy() for name in ("doc_id", "size", "tile", "indexed")
    )
    components = cell["component"].to_numpy().copy()
    is_single_tile = cell["first_tile"][0] == cell["second_tile"][0]
    index = InvertedIndex(*flatten_lists(cell["shingles"].combine_chunks()))
    pairs = []
    for query, size in enumerate(sizes.tolist()):
        candidate_mask = similarity.links(
            np.minimum(index.shared, index.shared[query]), size, sizes
        )
        candidate_mask &= (
            indexed
            & (components != components[query])
            & (is_single_tile | (tiles != tiles[query]))
        )
        candidate_mask[query:] = False
        if not candidate_mask.any():
            continue
        for other, overlap in index.search(
            query,
            similarity.required_overlap(size, int(sizes[candidate_mask].min())),
            candidate_mask,
        ):
            if similarity.links(overlap, size, sizes[other]):
                pairs.append(
                    (
                        *sorted((ids[query], ids[other])),
                        overlap,
                        size + sizes[other] - overlap,
                    )
                )
                if not all_pairs:
                    components[components == components[query]] = components[other]
                    candidate_mask &= components != components[other]
    return pa.table(
        list(np.array(pairs, np.int64).reshape(-1, len(LINK_SCHEMA)).T),
        schema=LINK_SCHEMA,
    )

"""Documents as sets of word shingles, and the overlap that makes two of them similar."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from greenhorn.llm.batches import (
    slice_batches,
    unflatten_lists,
    lengths_to_offsets,
    mix64,
    split_words,
)

HASH_SPACE = 1 << 64
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Two documents link if their sets of shingles of ``words`` words share at least ``percent`` of their union.

    The tests use integers only, and work on numbers, arrays and columns alike.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie in 1 to 100 percent"
            )

    def links(self, overlap, size, other_size):
        """Whether sets of these sizes link, if they have ``overlap`` shingles in common."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def may_link(self, overlap, size):
        """Whether ``overlap`` of a set's shingles are enough for a link with a set of any size."""
        return 100 * overlap >= self.percent * size

    def required_overlap(self, size: int, other_size: int) -> int:
        """The smallest overlap at which sets of these sizes link."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


def shingle_sets(texts: DataFrame, words: int, share: float = 1.0) -> DataFrame:
    """``doc_id``, the ``size`` of its set, and the 64-bit hashes of its ``shingles`` in the lowest ``share`` of hashes.

    A text with fewer than ``words`` words is one shingle, and one without words has none.
    """
    highest = np.uint64(min(int(share * HASH_SPACE), HASH_SPACE - 1))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = _distinct_per_row(*_window_hashes(batch["text"], words))
            wanted = np.flatnonzero(hashes <= highest)
            shingles = unflatten_lists(
                hashes[wanted].view(np.int64), np.searchsorted(wanted, offsets)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": np.diff(offsets),
                    "shingles": shingles,
                }
            )

    return texts.mapInArrow(shingle, "doc_id long, size long, shingles array<long>")


def _window_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' windows, end to end. Zeros behind each text fill up the window of a short one."""
    words = split_words(texts)
    distinct = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    counts = np.bincount(words.rows, minlength=len(texts))
    firsts = lengths_to_offsets(counts + width)
    padded = np.zeros(firsts[-1] + width, np.uint64)
    padded[np.arange(len(words.rows)) + words.rows * np.int64(width)] = word_hashes[
        words.codes
    ]

    combined = np.zeros(firsts[-1], np.uint64)
    for step in range(width):
        combined ^= combined >> np.uint64(29)
        combined *= ODD_MULTIPLIER
        combined += padded[step : step + len(combined)]
    windows = np.maximum(counts - width + 1, counts > 0)
    offsets = lengths_to_offsets(windows)
    return (
        mix64(
            combined[
                np.arange(offsets[-1]) + np.repeat((firsts - offsets)[:-1], windows)
            ]
        ),
        offsets,
    )


def _distinct_per_row(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    kept = np.flatnonzero(is_new[:-1])
    return hashes[kept], np.searchsorted(kept, offsets)

"""Bitmap filter that prunes candidate pairs before their sets are replicated (Sandes, Teodoro and Melo, 2020).

Each shingle flips one bit in its set's bitmap. The Hamming distance between two bitmaps is then at most the size of
the sets' symmetric difference, which gives an upper bound on their overlap. The filter has no false negatives, and
the search still verifies every remaining candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from greenhorn.llm.jaccard.shingles import Similarity

BITS_PER_SHINGLE = 2
WORD_BITS = 64
# Tiles per band. A bitmap is at most 1/16 the size of its set, so one task can hold the bitmaps of a whole band.
BAND_TILES = 16


def with_bitmaps(sets: DataFrame) -> DataFrame:
    """Return each ``set`` id with the ``bitmap`` of its ``shingles``."""

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = [
                bitmap_of(shingles.values.to_numpy()) for shingles in batch["shingles"]
            ]
            yield pa.record_batch(
                {"set": batch["set"], "bitmap": pa.array(bitmaps, pa.binary())}
            )

    return sets.select("set", "shingles").mapInArrow(
        compute_bitmaps, "set long, bitmap binary"
    )


def bitmap_of(shingles: np.ndarray) -> bytes:
    """Build a bitmap from shingle hashes. Its width is a power of two, so it can be folded to match any smaller set."""
    width = max(WORD_BITS, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount(shingles & (width - 1), minlength=width) & 1
    ).tobytes()


def folded(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold bitmaps to the width of the narrowest one and stack them as rows of 64-bit words."""
    words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    width = min(map(len, words))
    return np.stack([np.bitwise_xor.reduce(row.reshape(-1, width)) for row in words])


def assign_candidate_tiles(members: pa.Table, similarity: Similarity) -> pa.Table:
    """Emit the ``members`` of one or two bands once per ``partner`` tile that contains a candidate match.

    Unsettled tiles are numbered before settled ones, so every unresolved pair has an unsettled member in the first band.
    """
    columns = ("size", "tile", "indexed", "component", "settled")
    sizes, tiles, indexed, components, settled = (
        members[name].to_numpy() for name in columns
    )
    first_band, second_band = (
        members[name][0].as_py() for name in ("first_band", "second_band")
    )
    bands, tile_offsets = np.divmod(tiles, BAND_TILES)
    bitmaps = folded(members["bitmap"].to_pylist())
    other_indices = np.flatnonzero(bands == second_band)
    other_bitmaps = bitmaps[other_indices]
    other_sizes = sizes[other_indices]

    has_candidate = np.zeros((len(members), BAND_TILES), bool)
    for member in np.flatnonzero((bands == first_band) & ~settled):
        size = sizes[member]
        distances = np.bitwise_count(other_bitmaps ^ bitmaps[member]).sum(
            axis=1, dtype=np.int64
        )
        candidates = other_indices[
            similarity.links((size + other_sizes - distances) // 2, size, other_sizes)
        ]
        candidates = candidates[
            (components[candidates] != components[member])
            & (indexed[candidates] | indexed[member])
        ]
        has_candidate[member, tile_offsets[candidates]] = has_candidate[
            candidates, tile_offsets[member]
        ] = True

    rows, partner_offsets = np.nonzero(has_candidate)
    partner_tiles = (
        first_band + second_band - bands[rows]
    ) * BAND_TILES + partner_offsets
    return (
        members.drop_columns("bitmap")
        .take(rows)
        .append_column("partner", pa.array(partner_tiles, pa.int32()))
    )

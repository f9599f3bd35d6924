"""Cached encoding of distinct text segments, split at boundaries that the tokenizer never merges across."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from greenhorn.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
ID_BYTES = 4
# A segment's cache key is its bytes packed into three 64-bit parts, padded with 0xFF, which never occurs in UTF-8.
KEY_PARTS, KEY_BYTES = 3, 24
KEY_PADDING = np.frombuffer(
    b"".join(bytes(size).ljust(KEY_BYTES, b"\xff") for size in range(KEY_BYTES + 1)),
    "u8",
)
SLOT_BITS = 22
MAX_REMEMBERED = 1 << 20
MAX_REMEMBERED_BYTES = 32 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Segments per lookup batch, sized so that their keys fit in the CPU cache.
KEY_BATCH_SIZE = 1 << 14


class CachedSegmentEncoder:
    """Splits texts into roughly word-sized segments and caches the token IDs of short ones in a bounded hash table.

    ``can_split[a, b]`` is true if splitting a text between bytes ``a`` and ``b`` leaves its token IDs unchanged.
    Texts are never split after non-ASCII whitespace. ``encode`` is called on cache misses and returns int32 ID lists.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], can_split: np.ndarray
    ):
        self._encode = encode
        self._may_cut = can_split.ravel()
        self._highest_start = int(np.flatnonzero(can_split.any(axis=0)).max(initial=0))
        self._ends_wide_space = np.isin(np.arange(256), list(WIDE_SPACE_BYTES))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and each text's offset into them."""
        entries, text_starts = self._entries_of(texts)
        ids, offsets = flatten_bytes(self._ids.take(entries))
        return ids.view(np.int32), offsets[text_starts] // ID_BYTES

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        entries, text_starts = self._entries_of(texts)
        return (
            np.diff(
                lengths_to_offsets(np.diff(flatten_bytes(self._ids)[1]).take(entries))[
                    text_starts
                ]
            )
            // ID_BYTES
        )

    def _forget(self) -> None:
        """Reset the cache by pointing every slot at entry 0, a sentinel whose key matches no segment."""
        self._slots = np.zeros(1 << SLOT_BITS, np.int32)
        self._keys, self._ids = KEY_PADDING[None, :KEY_PARTS], pa.array([b""])

    def _entries_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's cache entry and each text's first segment index. New entries only fill empty slots."""
        if len(self._ids) > MAX_REMEMBERED or self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        windows = np.ndarray(
            len(data) + KEY_BYTES - 7, "u8", np.pad(data, (0, KEY_BYTES)), strides=1
        )

        entries = np.empty(len(starts), np.int32)
        for batch_start in range(0, len(starts), KEY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + KEY_BATCH_SIZE)
            keys, slots = _keys_and_slots(windows, starts[batch], lengths[batch])
            candidates = self._slots.take(slots)
            for cached_part, key_part in zip(
                self._keys.take(candidates, axis=0).T, keys
            ):
                candidates *= cached_part == key_part
            entries[batch] = candidates * (lengths[batch] < KEY_BYTES)

        if len(misses := np.flatnonzero(entries == 0)):
            new_segments = (
                unflatten_bytes(data, boundaries, pa.string())
                .take(misses)
                .dictionary_encode()
            )
            entries[misses] = len(self._ids) + new_segments.indices.to_numpy()
            distinct_misses = np.empty(len(new_segments.dictionary), np.int64)
            distinct_misses[new_segments.indices] = misses
            keys, slots = _keys_and_slots(
                windows, starts[distinct_misses], lengths[distinct_misses]
            )
            ids, id_offsets = flatten_lists(self._encode(new_segments.dictionary))
            self._ids = pa.concat_arrays(
                [self._ids, unflatten_bytes(ids, id_offsets * ID_BYTES, pa.binary())]
            )
            self._keys = np.concatenate([self._keys, np.ascontiguousarray(keys.T)])
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[distinct_misses[is_free]]
        return entries, np.searchsorted(boundaries, offsets)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(data[2:] <= self._highest_start)
        prev_bytes = data[1:].take(candidates)
        allowed = self._may_cut.take(
            prev_bytes.astype(np.uint16) << 8 | data[2:].take(candidates)
        )
        non_ascii = np.flatnonzero(prev_bytes >= 0x80)
        allowed[non_ascii] &= ~self._ends_wide_space[data[candidates[non_ascii]]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:][candidates] = allowed
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def _keys_and_slots(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return cache keys (one row per key part) and hash slots. ``windows[i]`` holds the 8 bytes at offset ``i``."""
    keys = np.empty((KEY_PARTS, len(starts)), np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    for part, key in enumerate(keys):
        np.bitwise_or(
            windows[8 * part :][starts],
            KEY_PADDING[part::KEY_PARTS].take(lengths, mode="clip"),
            out=key,
        )
        hashes += key
        hashes *= ODD_MULTIPLIER
    return keys, (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)

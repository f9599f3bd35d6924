"""Executor-side Arrow helpers: size-bounded batching and conversion between ragged columns and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from greenhorn.llm.workers import release_memory

SLICE_BYTES = 4 << 20
# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in text order: word ``i`` is ``distinct[codes[i]]`` and belongs to text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice holds at most ``SLICE_BYTES`` of ``column``, excluding its first row.

    Processing a slice needs many times its size in memory, which is released after the last slice as the worker
    goes idle.
    """
    for batch in batches:
        starts = run_starts(
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // SLICE_BYTES
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, most: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables whose sum of ``column``, excluding the first row, does not exceed ``most``."""
    buffered, total, bucket = [], 0, 0
    for batch in filter(len, batches):
        running_totals = total + np.cumsum(batch[column].to_numpy(), dtype=np.int64)
        for start, end in pairwise(
            [*run_starts(running_totals // most).tolist(), len(batch)]
        ):
            if buffered and running_totals[start] // most > bucket:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, end - start))
            bucket = running_totals[start] // most
        total = running_totals[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. The array must have no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    starts = np.frombuffer(
        starts, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )[values.offset :]
    return np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]], np.subtract(
        starts, starts[0], dtype=np.int64
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from concatenated bytes and byte offsets, without copying ``data``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenizedWords:
    """Lowercase ASCII letters, then split on ASCII whitespace and the given ASCII ``separators``."""
    data, offsets = flatten_bytes(texts)
    translation = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = unflatten_bytes(
        np.frombuffer(data.tobytes().translate(translation), np.uint8),
        offsets,
        pa.string(),
    )
    word_lists = pc.ascii_split_whitespace(normalized)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    row_indices = offsets_to_row_indices(
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    )
    return TokenizedWords(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices[non_empty]
    )


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two non-negative integer arrays, with the count of each pair."""
    shift = int(minor.max(initial=0)).bit_length()
    dtype = (
        np.uint32 if int(major.max(initial=0)).bit_length() + shift <= 32 else np.uint64
    )
    keys = major.astype(dtype) << dtype(shift) | minor.astype(dtype)
    keys.sort()
    starts = run_starts(keys)
    distinct_keys = keys[starts].astype(np.int64)
    return (
        distinct_keys >> shift,
        distinct_keys & ((1 << shift) - 1),
        np.diff(starts, append=len(keys)),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

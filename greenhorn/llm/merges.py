"""Vectorized byte-pair encoding (BPE) merges, applied to many words at once in rounds over flat arrays."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

from greenhorn.llm.batches import lengths_to_offsets

# Sentinel for the position of a symbol that was merged into the preceding one.
MERGED_AWAY = -1
# Each round applies only one merge per word, so words longer than this are processed in windows.
WINDOW = 512
# Words per batch, sized so that the arrays stay in the CPU cache between rounds.
WORD_BATCH_SIZE = 1 << 13


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into a single int64 key."""
    return left.astype(np.int64) << 32 | right


class MergeTable:
    """BPE merge rules mapping adjacent ``pairs`` to ``merged`` tokens. ``ranks`` holds each id's merge priority."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray, ranks: np.ndarray):
        self._pairs = pd.Index(pairs)
        # Append a sentinel id that means "no mergeable pair" and ranks last.
        self._merged = np.append(merged, len(ranks)).astype(np.int32)
        self._turns = np.append(ranks, ranks.max() + 1).astype(np.int64) << 32

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated non-empty words. Each token is stored at the position of its first symbol."""
        long_words = np.flatnonzero(lengths > WINDOW)
        offsets = lengths_to_offsets(lengths)
        boundaries = np.unique(
            np.concatenate(
                [
                    np.arange(0, len(lengths), WORD_BATCH_SIZE),
                    long_words,
                    long_words + 1,
                    [len(lengths)],
                ]
            )
        )
        result = np.empty_like(symbols)
        for start, end in pairwise(boundaries):
            span = slice(offsets[start], offsets[end])
            if lengths[start] > WINDOW:
                result[span] = self._by_windows(symbols[span], WINDOW)
            else:
                result[span] = self._rounds(symbols[span], lengths[start:end])
        return result

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(pair_keys(left, right))]

    def _rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Repeatedly merge each word's leftmost best-ranked pair, dropping finished words from the working arrays."""
        no_pair = self._merged[-1]
        result = np.full_like(symbols, MERGED_AWAY)
        symbols, original_positions, offsets = (
            symbols.copy(),
            np.arange(len(symbols)),
            lengths_to_offsets(lengths),
        )
        merged_ids = self._look_up(symbols, np.roll(symbols, -1))
        while len(symbols):
            merged_ids[offsets[1:] - 1] = no_pair
            rank_keys = self._turns.take(merged_ids) | np.arange(len(symbols))
            best_positions = np.minimum.reduceat(rank_keys, offsets[:-1]) & 0xFFFFFFFF
            can_merge = merged_ids[best_positions] != no_pair
            is_active = np.repeat(can_merge, lengths)
            finished = np.flatnonzero(~is_active)
            result[original_positions[finished]] = symbols[finished]

            merge_positions = best_positions[can_merge]
            index_in_word = (best_positions - offsets[:-1])[can_merge]
            symbols[merge_positions] = merged_ids[merge_positions]
            is_active[merge_positions + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            original_positions = original_positions[active]
            merged_ids = merged_ids[active]
            lengths = lengths[can_merge] - 1

            offsets = lengths_to_offsets(lengths)
            merge_positions = offsets[:-1] + index_in_word
            changed = np.concatenate(
                [
                    merge_positions[index_in_word > 0] - 1,
                    merge_positions[index_in_word < lengths - 1],
                ]
            )
            merged_ids[changed] = self._look_up(symbols[changed], symbols[changed + 1])
        return result

    def _by_windows(self, word: np.ndarray, window_size: int) -> np.ndarray:
        """Merge one long word in linear time using overlapping windows.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own text. Each
        window therefore starts at a token from the previous window and must reproduce that token. On a mismatch, the
        word is retried with a larger window.
        """
        result, cache, start = np.empty_like(word), {}, 0
        while True:
            window = word[start : start + window_size]
            if (key := window.tobytes()) not in cache:
                cache[key] = self._rounds(window, np.array([len(window)]))
            if start and cache[key][0] != result[start]:
                return self._by_windows(word, 2 * window_size)
            result[start : start + window_size] = cache[key]
            if start + window_size >= len(word):
                return result
            start += np.flatnonzero(cache[key][: window_size * 7 // 8] != MERGED_AWAY)[
                -1
            ]

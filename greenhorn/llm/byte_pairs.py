"""Vectorized byte-pair encoding (BPE) of individual words, using the model from a ``.json`` vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from greenhorn.llm.batches import unflatten_lists, flatten_bytes
from greenhorn.llm.merges import MERGED_AWAY, MergeTable, pair_keys


class BytePairEncoder:
    """BPE encoder for pre-tokenized, normalized words that matches the output of the ``tokenizers`` library."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _byte_alphabet()
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_ids = np.array([vocab[char + suffix] for char in alphabet], np.int32)
        left, right, merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in _merges(model)]
        ).T
        ranks = np.full(max(vocab.values()) + 1, len(merged))
        ranks[merged] = np.arange(len(merged))
        self._merges = MergeTable(pair_keys(left, right), merged, ranks)

    @staticmethod
    def supports(model: dict) -> bool:
        """Check that the model merges by rank only, covers all bytes, and has a unique merge for each merged token."""
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
            return False
        suffixes = {"", model.get("end_of_word_suffix") or ""}
        has_all_bytes = all(
            char + suffix in model["vocab"]
            for char in _byte_alphabet()
            for suffix in suffixes
        )
        return has_all_bytes and 0 < len({a + b for a, b in _merges(model)}) == len(
            model["merges"]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = flatten_bytes(words)
        symbols = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_ids[data[last_indices]]
        merged = self._merges.merge(symbols, np.diff(offsets))
        token_indices = np.flatnonzero(merged != MERGED_AWAY)
        return unflatten_lists(
            merged[token_indices], np.searchsorted(token_indices, offsets)
        )


def _merges(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest to code points from 256 up."""
    non_printable = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]

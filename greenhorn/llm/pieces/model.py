"""An array-backed SentencePiece BPE model that encodes and decodes texts in batches."""

from __future__ import annotations

import re
import sys
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from greenhorn.llm.batches import unflatten_lists, flatten_bytes, lengths_to_offsets
from greenhorn.llm.merges import MERGED_AWAY, MergeTable, pair_keys
from greenhorn.llm.pieces.model_file import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    read_pieces,
)
from greenhorn.llm.stretches import CachedSegmentEncoder

# SentencePiece's whitespace marker, surface form for unknown pieces, and BOS and EOS tokens.
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
BEGIN = "<s>"
END = "</s>"
# Texts are split into segments before these characters, unless a piece could span the boundary.
SEPARATORS = b" \t\n\r,.;:!?"
UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A BPE tokenizer that produces the same ids and texts as the SentencePiece library for the same model."""

    def __init__(self, pieces: list[Piece]):
        self._surfaces = [_surface_bytes(piece) for piece in pieces]
        self._kinds = np.array([piece.kind for piece in pieces], np.int8)
        control_ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == CONTROL
        }
        self.begin_id = control_ids.get(BEGIN)
        self.end_id = control_ids.get(END)
        self._byte_ids = np.array(
            sorted(np.flatnonzero(self._kinds == BYTE), key=self._surfaces.__getitem__),
            np.int32,
        )

        vocab = {
            self._surfaces[piece_id].decode(): piece_id
            for piece_id in np.flatnonzero(self._kinds == NORMAL).tolist()
        }
        self._characters = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        bigrams = {pair for text in vocab for pair in pairwise(text)}
        self._neighbours = pd.Index(
            pair_keys(
                *np.array([(vocab[left], vocab[right]) for left, right in bigrams]).T
            )
        )
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[:, list(SEPARATORS)] = True
        for left, right in bigrams:
            self._may_cut[left.encode()[-1], right.encode()[0]] = False
        self._merges = _build_merge_table(
            vocab, np.array([piece.score for piece in pieces])
        )

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a ``.model`` file from the submitting host's local filesystem."""
        return cls(read_pieces(Path(path).read_bytes()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the offsets that delimit each text."""
        normalised = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(normalised, ""),
            normalised,
            pc.binary_replace_slice(normalised, 0, 0, " "),
        )
        return self._stretches.encode(prefixed)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode lists of ids to texts. Control ids are dropped, and each invalid UTF-8 byte becomes U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            raise ValueError("an id lies outside the vocabulary")
        texts = []
        for start, end in pairwise(offsets.tolist()):
            row_ids = ids[start:end]
            text = flatten_bytes(self._surface_array.take(row_ids))[0].tobytes()
            kinds = self._kinds.take(row_ids)
            if text and kinds[(kinds != CONTROL).argmax()] == NORMAL:
                text = text.removeprefix(b" ")
            texts.append(_decode_utf8(text))
        return pa.array(texts, pa.string())

    @cached_property
    def _stretches(self) -> CachedSegmentEncoder:
        return CachedSegmentEncoder(self._encode_stretches, self._may_cut)

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self._surfaces, pa.binary())

    @cached_property
    def _character_ids(self) -> np.ndarray:
        ids = np.full(sys.maxunicode + 1, -1, np.int32)
        ids[list(self._characters)] = list(self._characters.values())
        return ids

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        """Apply BPE merges within words. A word ends between any two symbols that are never adjacent in a piece."""
        symbols, offsets = self._symbols(segments)
        is_word_start = np.ones(len(symbols) + 1, bool)
        is_word_start[1:-1] = (
            self._neighbours.get_indexer(pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_word_start[offsets] = True
        merged = self._merges.merge(symbols, np.diff(np.flatnonzero(is_word_start)))
        token_positions = np.flatnonzero(merged != MERGED_AWAY)
        return unflatten_lists(
            merged[token_positions], np.searchsorted(token_positions, offsets)
        )

    def _symbols(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each known character to its id, falling back to one id per byte for unknown characters."""
        data, offsets = flatten_bytes(segments)
        is_char_start = data & 0xC0 != 0x80
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_ids = self._character_ids[code_points][np.cumsum(is_char_start) - 1]
        symbol_positions = np.flatnonzero(is_char_start | (char_ids < 0))
        return np.where(char_ids < 0, self._byte_ids[data], char_ids)[
            symbol_positions
        ], np.searchsorted(symbol_positions, offsets)


def _surface_bytes(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {CONTROL: "", UNKNOWN: UNKNOWN_SURFACE}
        .get(piece.kind, piece.text.replace(SPACE_MARK, " "))
        .encode()
    )


def _decode_utf8(encoded: bytes) -> str:
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return UNDECODED_BYTE.sub("�", encoded.decode(errors="surrogateescape"))


def _build_merge_table(vocab: dict[str, int], scores: np.ndarray) -> MergeTable:
    """Build a merge for each pair of pieces whose concatenation is a piece. Higher scores rank first; equal scores tie."""
    splits = (
        (text[:i], text[i:], piece_id)
        for text, piece_id in vocab.items()
        for i in range(1, len(text))
    )
    left, right, merged = np.array(
        [
            (vocab[a], vocab[b], piece_id)
            for a, b, piece_id in splits
            if a in vocab and b in vocab
        ]
    ).T
    return MergeTable(
        pair_keys(left, right), merged, np.unique(-scores, return_inverse=True)[1]
    )

"""Vocabulary files of the ``tokenizers`` library, and encoding batches of texts with them."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from greenhorn.llm.batches import unflatten_bytes, flatten_bytes
from greenhorn.llm.byte_pairs import BytePairEncoder
from greenhorn.llm.stretches import CachedSegmentEncoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ENCODE_BATCH_SIZE = 2048
# The characters before which a word of ASCII letters is cut off.
SEPARATORS = b' \t\n\r,.;:!?"#$%&()*+-/'
# A single word of Latin, Greek or Cyrillic letters, which composing leaves as it is.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿά-ώЀ-џ]+$"
NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\r", b"   ").lower()

# Steps, as the vocabulary files spell them, that treat the two sides of a word's end independently.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
SPLITTER_KEEPING_SPACES = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]
SPLITTER_DROPPING_SPACES = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """The file ``name`` in ``folder``, by default the one that the environment names."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return Path(folder, name)


@dataclass
class TextTokenizer:
    """The content of a ``.json`` vocabulary file. Broadcast it, and each worker builds its tokenizer once.

    It adds no special tokens, and neither truncates nor pads. The strings of special tokens in a text get their
    special ids, unless ``specials_are_text``.

    The ids are always those of the library. If the file's steps are known to treat each word on its own, a distinct
    word is encoded only once, and plain words are merged many at a time. Otherwise the library gets whole texts.
    """

    definition: str
    specials_are_text: bool = False

    @classmethod
    def load(cls, path: str | Path, specials_are_text: bool = False) -> TextTokenizer:
        """Read a file on the submitting host."""
        return cls(Path(path).read_text(encoding="utf-8"), specials_are_text)

    def __getstate__(self) -> dict:
        return {
            "definition": self.definition,
            "specials_are_text": self.specials_are_text,
        }

    @cached_property
    def library(self) -> Tokenizer:
        """The library's tokenizer. It uses one thread, since a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_are_text
        return tokenizer

    @cached_property
    def size(self) -> int:
        """One more than the largest id."""
        return max(self.library.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` end to end, and the offsets of the texts in them."""
        return self._stretches.encode(self._words.folded(texts))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        return self._stretches.count(self._words.folded(texts))

    @cached_property
    def _words(self) -> _WordEncoder:
        return _WordEncoder(self.library, json.loads(self.definition)["model"])

    @cached_property
    def _stretches(self) -> CachedSegmentEncoder:
        return CachedSegmentEncoder(self._words.encode, self._words.may_cut)


class _WordEncoder:
    """The shortcuts that a tokenizer's steps allow."""

    def __init__(self, library: Tokenizer, model: dict):
        self._library = library
        added = library.get_added_tokens_decoder().values()
        normalizers = _steps(library.normalizer, "normalizers")
        splitter = _steps(library.pre_tokenizer, "pretokenizers")
        is_local = (
            all(step in LOCAL_NORMALIZERS for step in normalizers)
            and splitter in (SPLITTER_KEEPING_SPACES, SPLITTER_DROPPING_SPACES)
            and not any(
                token.lstrip or token.rstrip or token.single_word or token.normalized
                for token in added
            )
        )
        self._added = [token.content.encode() for token in added]
        self._drops_spaces = splitter == SPLITTER_DROPPING_SPACES
        self._lowers = {"type": "Lowercase"} in normalizers
        self._folds = is_local and self._drops_spaces and self._lowers
        self._byte_pairs = (
            BytePairEncoder(model)
            if is_local and BytePairEncoder.supports(model)
            else None
        )

        may_cut = np.zeros((256, 256), bool)
        may_cut[ord("!") :, ord(" ")] = may_cut[
            np.ix_(list(string.ascii_letters.encode()), list(SEPARATORS))
        ] = is_local
        for token in self._added:
            for pair in pairwise(token):
                may_cut[pair] = False
        self.may_cut = may_cut

    def folded(self, texts: pa.Array) -> pa.Array:
        """Remove differences in case and white space that the tokenizer ignores, unless an added token could care."""
        if not self._folds:
            return texts
        data, offsets = flatten_bytes(texts)
        folded = data.tobytes().translate(NORMALIZATION_TABLE)
        if any(token.translate(NORMALIZATION_TABLE) in folded for token in self._added):
            return texts
        return unflatten_bytes(np.frombuffer(folded, np.uint8), offsets, pa.string())

    def encode(self, stretches: pa.Array) -> pa.ListArray:
        """The ids of each stretch of text."""
        if self._byte_pairs is None:
            return self._by_library(stretches)
        is_plain = pc.match_substring_regex(stretches, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = (
            pc.utf8_lower(stretches.filter(is_plain))
            if self._lowers
            else stretches.filter(is_plain)
        )
        merged = self._byte_pairs.encode(
            pc.ascii_ltrim_whitespace(words) if self._drops_spaces else words
        )
        both = pa.concat_arrays([merged, self._by_library(stretches.filter(~is_plain))])
        return both.take(
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        parts = batched(texts.to_numpy(zero_copy_only=False), ENCODE_BATCH_SIZE)
        ids = [
            each.ids
            for part in parts
            for each in self._library.encode_batch_fast(part, add_special_tokens=False)
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _steps(component, sequence_key: str) -> list[dict]:
    if component is None:
        return []
    described = json.loads(component.__getstate__())
    return described.get(sequence_key, [described])

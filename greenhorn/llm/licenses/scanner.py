"""Match all license tags and phrases against a batch of texts in a single Aho-Corasick pass."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from greenhorn.llm.batches import PUNCTUATION, unflatten_lists, flatten_bytes
from greenhorn.llm.licenses.catalogue import Policy
from greenhorn.llm.licenses.expressions import evaluate, read_tokens

SPACE = ord(" ")
NORMALIZATION_TABLE = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION)).lower()
TAG_DELIMITER = re.compile(rb"""["']?[ \t]*[:=][ \t]*["']?""")
FINDING_TYPE = pa.struct(
    {
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "expression": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
        "is_nested": pa.bool_(),
    }
)


class Pattern(NamedTuple):
    """A search ``phrase`` with its word count in ``words``. ``label`` is a notice's license, or ``None`` for a tag."""

    phrase: str
    words: int
    label: str | None


class LicenseScanner:
    """Matches ``notices`` and ``tags`` as sequences of consecutive words, ignoring the separators between them."""

    def __init__(self, notices: Mapping[str, str], tags: Sequence[str], policy: Policy):
        self._policy = policy
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, **dict.fromkeys(tags)}.items():
            words = phrase.encode().translate(NORMALIZATION_TABLE).split()
            padded_phrase = _bytes_to_chars(b" %s " % b" ".join(words))
            if not words or not self._automaton.add_word(
                padded_phrase, Pattern(phrase, len(words), label)
            ):
                raise ValueError(
                    f"the phrase {phrase!r} has no words, or the same ones as another"
                )
        if not len(self._automaton):
            raise ValueError("there is nothing to scan for")
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's word count and its ``FINDING_TYPE`` structs, ordered by position."""
        data, offsets = flatten_bytes(texts)
        raw = np.insert(data, offsets, ord("\n")).tobytes()
        boundaries = offsets + np.arange(len(offsets))
        normalized = np.frombuffer(raw.translate(NORMALIZATION_TABLE), np.uint8)
        word_mask = normalized != SPACE
        starts, ends = (
            (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1).reshape(-1, 2).T
        )
        word_offsets = np.searchsorted(starts, boundaries)

        # Keep one space after each word so that the automaton matches whole words only.
        word_mask[0] = word_mask[ends] = True
        rows, findings, max_end = [], [], 0
        for first_word, pattern in self._matches(
            normalized[word_mask], np.cumsum(ends - starts + 1)
        ):
            row = int(np.searchsorted(word_offsets, first_word, "right")) - 1
            last_word = first_word + pattern.words - 1
            if last_word < word_offsets[row + 1] and (
                terms := self._terms(pattern, raw, ends[last_word], boundaries[row + 1])
            ):
                end = terms.pop("end")
                text_start = boundaries[row] + 1
                location = {
                    "word": first_word - word_offsets[row],
                    "start": starts[first_word] - text_start,
                    "end": end - text_start,
                }
                findings.append(
                    {
                        "phrase": pattern.phrase,
                        **location,
                        **terms,
                        "is_nested": bool(end <= max_end),
                    }
                )
                rows.append(row)
                max_end = max(max_end, end)
        finding_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        return np.diff(word_offsets), unflatten_lists(
            pa.array(findings, FINDING_TYPE), finding_offsets
        )

    def _matches(
        self, normalized: np.ndarray, space_positions: np.ndarray
    ) -> list[tuple[int, Pattern]]:
        """Return the first word index and pattern of each match, sorted by position and then longest first."""
        hits = list(self._automaton.iter(_bytes_to_chars(normalized.tobytes())))
        last_words = np.searchsorted(space_positions, [end for end, _ in hits]).tolist()
        matches = [
            (last_word - pattern.words + 1, pattern)
            for last_word, (_, pattern) in zip(last_words, hits)
        ]
        return sorted(matches, key=lambda match: (match[0], -match[1].words))

    def _terms(self, pattern: Pattern, raw: bytes, end: int, stop: int) -> dict | None:
        """Return the license terms of the match ending at ``end``, or ``None`` for a tag with no delimiter after it."""
        if pattern.label is not None:
            return {
                "end": end,
                "labels": [pattern.label],
                "restriction": self._policy.restriction(pattern.label),
            }
        if not (delimiter := TAG_DELIMITER.match(raw, end, stop)):
            return None
        tokens, end = read_tokens(raw, delimiter.end(), stop)
        restriction, licenses = evaluate(tokens, self._policy)
        expression = raw[delimiter.end() : end].decode()
        return {
            "end": end,
            "expression": expression,
            "labels": list(licenses),
            "restriction": restriction,
        }


def _bytes_to_chars(data: bytes) -> str:
    """Decode each byte as one character, because the automaton only accepts strings."""
    return data.decode("latin-1")

"""Chat template that encodes each turn as ``<|im_start|>``, the role, a newline, the text and ``<|im_end|>``."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from tokenizers import decoders

from greenhorn.llm.tokenizer import TextTokenizer

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape special tokens by inserting a backslash into every ``<|``, including already escaped ones."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


@dataclass(frozen=True)
class ChatTemplate:
    """A lossless tokenizer, the token ids of the two turn delimiters, and the roles included in the loss."""

    tokenizer: TextTokenizer
    start_id: int
    end_id: int
    trained_roles: tuple[str, ...] = ("assistant",)

    @classmethod
    def load(cls, path: str | Path) -> ChatTemplate:
        """Load a byte-level ``.json`` vocabulary. Missing turn delimiters get ids after the last vocabulary id."""
        tokenizer = TextTokenizer.load(path, specials_are_text=True)
        backend = tokenizer.library
        if backend.normalizer is not None or not isinstance(
            backend.decoder, decoders.ByteLevel
        ):
            raise ValueError(
                "conversations can only be read back with a byte-level tokenizer that changes no text"
            )
        vocab_ids = map(backend.token_to_id, (TURN_START, TURN_END))
        return cls(
            tokenizer,
            *(
                new_id if id_ is None else id_
                for new_id, id_ in enumerate(vocab_ids, tokenizer.size)
            ),
        )

    def encode(self, turns: list[Turn]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return token ids and a loss mask per turn. Role and text are encoded separately, so no token spans both."""
        parts = [
            part
            for role, text in turns
            for part in (quote(role, safe=" ") + "\n", escape(text))
        ]
        ids, offsets = self.tokenizer.encode(pa.array(parts, pa.string()))
        encoded = []
        for turn, role_start, text_start, end in zip(
            turns, offsets[::2], offsets[1::2], offsets[2::2]
        ):
            turn_ids = np.concatenate(
                [[self.start_id], ids[role_start:end], [self.end_id]], dtype=np.int32
            )
            loss_mask = np.zeros(len(turn_ids), bool)
            loss_mask[1 + text_start - role_start : -1] = (
                turn.role in self.trained_roles
            )
            encoded.append((turn_ids, loss_mask))
        return encoded

    def decode(self, ids: np.ndarray, loss_mask: np.ndarray) -> dict:
        """Decode a conversation into ``formatted`` text, ``turns`` and the ``loss_text`` selected by the loss mask."""
        bounds = list(pairwise([*np.flatnonzero(ids == self.start_id), len(ids)]))
        bodies = [self._text(ids[start + 1 : end - 1]) for start, end in bounds]
        return {
            "formatted": "".join(TURN_START + body + TURN_END for body in bodies),
            "turns": [
                Turn(unquote(role), unescape(text))
                for role, text in (body.split("\n", 1) for body in bodies)
            ],
            "loss_text": "".join(
                unescape(self._text(ids[start:end][loss_mask[start:end]]))
                for start, end in bounds
            ),
        }

    def _text(self, ids: np.ndarray) -> str:
        return self.tokenizer.library.decode(ids.tolist(), skip_special_tokens=False)

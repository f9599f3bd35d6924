"""Synthetic test texts and order-insensitive row comparison."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from collections.abc import Iterable

from hypothesis import strategies as st
from pyspark.sql import DataFrame

SYLLABLES = "ka lo mi ren tu sha bel or ni da ves pu".split()
FUNCTION_WORDS = "the of and to in is that with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  words  ",
    "It's 12,345.6 o'clock; they'll say \"no\"!\r\n\r\nNext\tline...",
    "İstanbul ẞ ΣΑΣ café cafe\u0301 \u00a0\u2003 wide\u3000 spaces \x85 \x00 \x1f end",
    "日本語のテキスト。 🙂👩‍👩‍👧 𓀀 \U0010ffff \ufffd",
    "a <|endoftext|> b  <|endoftext|><|startoftext|> <s></s><unk><0x41>",
    "▁marked▁▁spaces ▁ ▁",
]
# One row per edge-case text, plus a duplicate row, a duplicate ID and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "one"),
    (5, "another text"),
    (None, "no id"),
    (None, None),
]

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    ",",
    ".",
    "!",
    "'",
    "'ll",
    "'s",
    "the",
    "In",
    "a",
    "7",
    "é",
    "ß",
    "\u0301",
]
FRAGMENTS += [
    "\u00a0",
    "\u2003",
    "\u2028",
    "\u1680",
    "\x85",
    "\x1c",
    "語",
    "🙂",
    "▁",
    "<|endoftext|>",
    "<|",
    "|>",
    "\\",
]
edge_case_text_strategy = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), st.text(max_size=30)
)


def words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words, mixed with about 30% function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    ]


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text of ``n_words`` words, split into sentences and lines."""
    tokens = words(seed, n_words)
    sentences = [
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_counts = Counter(map(tuple, actual.collect()))
    expected_counts = Counter(expected)
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )

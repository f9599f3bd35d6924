"""Greedy filling of context windows with each seed's top-scoring unused neighbours."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple


@dataclass(frozen=True)
class Packing:
    """Configuration for document packing.

    Attributes:
        window: Number of tokens in a full sequence.
        shard_tokens: Approximate number of tokens per index shard.
        split_tail: Whether to split the tokens after the last full window into sequences with power-of-two lengths,
            which need no padding. If false, they form a single sequence.
        seeds: Maximum number of seeds that query the index in one round.
        neighbours: Total number of neighbours retrieved across all seeds in a round.
    """

    window: int = 4096
    shard_tokens: int = 1 << 22
    split_tail: bool = True
    seeds: int = 2048
    neighbours: int = 1 << 21

    def __post_init__(self):
        if min(self.window, self.shard_tokens, self.seeds, self.neighbours) < 1:
            raise ValueError(
                "window, shard_tokens, seeds and neighbours must be positive"
            )

    def sequence_lengths(self, num_tokens: int) -> Iterator[int]:
        """Yield the lengths of the sequences needed to hold ``num_tokens`` tokens."""
        full_windows, tail = divmod(num_tokens, self.window)
        yield from repeat(self.window, full_windows)
        tail_lengths = (
            [tail & 1 << bit for bit in reversed(range(tail.bit_length()))]
            if self.split_tail
            else [tail]
        )
        yield from filter(None, tail_lengths)


class NeighbourPage(NamedTuple):
    """A seed and its ranked neighbours as (document, remaining tokens) pairs. ``everything`` marks an exhaustive page."""

    documents: Iterable[tuple[int, int]]
    everything: bool


class Placement(NamedTuple):
    """Assigns the first ``length`` of a ``document``'s remaining tokens (``left``) to an ``offset`` in a ``sequence``."""

    document: int
    left: int
    length: int
    sequence: int
    offset: int


def fill_windows(
    pages: Iterable[NeighbourPage], sequence_id: int, packing: Packing
) -> Iterator[Placement]:
    """Fill the window of each unused seed with its top-scoring unused neighbours.

    The last neighbour is split at the window boundary. It then fills as many further full windows as it can, and its
    remainder stays unused. A seed whose page is too short to fill its window also stays unused, unless the page covers
    the rest of the corpus. Windows are numbered starting at ``sequence_id``.
    """
    remaining: dict[int, int] = {}
    for page in pages:
        selected, num_tokens = _select_documents(page, remaining, packing.window)
        remaining |= selected
        documents = iter(selected)
        document = next(documents, None)
        for capacity in packing.sequence_lengths(num_tokens):
            offset = 0
            while offset < capacity:
                document = document if remaining[document] else next(documents)
                length = min(remaining[document], capacity - offset)
                yield Placement(
                    document, remaining[document], length, sequence_id, offset
                )
                remaining[document], offset = (
                    remaining[document] - length,
                    offset + length,
                )
            sequence_id += 1


def _select_documents(
    page: NeighbourPage, remaining: dict[int, int], window: int
) -> tuple[dict[int, int], int]:
    """Return the documents for a seed's windows, mapped to their remaining tokens, and the number of tokens to place."""
    selected, num_tokens, target_tokens = {}, 0, None
    for document, initial_tokens in page.documents:
        if document not in selected and (
            available := remaining.get(document, initial_tokens)
        ):
            selected[document], num_tokens = available, num_tokens + available
        target_tokens = (
            -(-num_tokens // window) * window
            if target_tokens is None
            else target_tokens
        )
        if num_tokens >= target_tokens:
            return selected, num_tokens - num_tokens % window
    return selected, num_tokens * page.everything

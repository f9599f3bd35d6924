"""Build one block of a Merkle tree incrementally, updating witnesses as nodes are appended in order.

A node's *witness* (its Merkle authentication path) has one step per level above it. Each step holds the sibling digests
to the ``left`` and ``right`` of the node's ancestor at that level. All digests are hex strings.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

from greenhorn.llm.batches import unflatten_lists, lengths_to_offsets

WITNESS_DDL = "array<struct<left: string, right: string>>"
STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: ``arity`` children per parent, and ``block_levels`` levels built by one task per block."""

    arity: int = 8
    block_levels: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a run needs at least two nodes, and a block at least one level"
            )

    @property
    def block_nodes(self) -> int:
        """The number of nodes at the bottom level of a full block."""
        return self.arity**self.block_levels

    def levels_over(self, num_nodes: int) -> int:
        """Return the number of levels needed to reduce ``num_nodes`` nodes to one, capped at ``block_levels``."""
        return next(
            (
                level
                for level in range(self.block_levels)
                if self.arity**level >= num_nodes
            ),
            self.block_levels,
        )


class MerkleAccumulator:
    """An append-only Merkle tree of fixed height, filled from left to right.

    A subtree is *open* until its run of siblings is full. Its witness step starts with the preceding siblings and is
    extended as each later sibling is completed. All nodes in a subtree share that step, which keeps appends cheap.
    """

    def __init__(self, arity: int, levels: int):
        self._arity = arity
        self._open: list[list[str]] = [[] for _ in range(levels + 1)]
        self._steps: list[list[dict[str, str]]] = [[] for _ in range(levels)]

    @classmethod
    def over(cls, digests: Iterable[str], arity: int, levels: int) -> MerkleAccumulator:
        """Build and finalize a tree from at least one and at most ``arity ** levels`` digests."""
        tree = cls(arity, levels)
        for digest in digests:
            tree.append(digest)
        tree.finish()
        return tree

    def append(self, digest: str, level: int = 0) -> None:
        """Append the next node, or the root of the next subtree if ``level`` is above 0."""
        siblings = self._open[level]
        if level < len(self._steps):
            steps = self._steps[level]
            for step in steps[len(steps) - len(siblings) :]:
                step["right"] += digest
            steps.append({"left": "".join(siblings), "right": ""})
        siblings.append(digest)
        if len(siblings) == self._arity:
            self._close(level)

    def finish(self) -> None:
        """Finalize the tree by hashing every partially filled run of siblings."""
        for level in range(len(self._steps)):
            if self._open[level]:
                self._close(level)

    @property
    def root(self) -> str:
        """The root digest of the finalized tree."""
        (root,) = self._open[-1]
        return root

    def witnesses(
        self, positions: np.ndarray, parent_steps: list[dict[str, str]]
    ) -> pa.ListArray:
        """Return the witness of each node at ``positions`` in the finalized tree, with ``parent_steps`` appended."""
        steps = pa.array(
            [step for level in self._steps for step in level] + parent_steps, STEP_TYPE
        )
        *level_starts, end = lengths_to_offsets([len(level) for level in self._steps])
        local_indices = positions[:, None] // self._arity ** np.arange(
            len(level_starts)
        ) + np.array(level_starts, np.int64)
        step_indices = np.hstack(
            [local_indices, np.tile(np.arange(end, len(steps)), (len(positions), 1))]
        )
        return unflatten_lists(
            steps.take(step_indices.ravel()),
            np.arange(len(positions) + 1) * step_indices.shape[1],
        )

    def _close(self, level: int) -> None:
        siblings, self._open[level] = self._open[level], []
        self.append(sha256("".join(siblings).encode()).hexdigest(), level + 1)

"""A prefix tree of conversation turns, serialized depth-first into a single row of tokens."""

from __future__ import annotations

from itertools import takewhile

import numpy as np
import pyarrow as pa

from greenhorn.llm.chat.template import Turn

INTERVALS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
TREE_SCHEMA = pa.schema(
    {
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(
            pa.struct(
                {
                    "start": pa.int32(),
                    "end": pa.int32(),
                    "ancestors": INTERVALS_TYPE,
                    "shared_by": pa.int32(),
                }
            )
        ),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_node": pa.int32()})
        ),
    }
)


class PrefixTree:
    """Prefix tree built from conversations, which must be sorted so that those with a common prefix are adjacent.

    In that order a conversation can only branch from the previous one, so appending its new turns keeps the
    tokens in depth-first order.
    """

    def __init__(self):
        self.tokens = 0
        self.conversations: list[dict] = []
        self._nodes: list[dict] = []
        self._columns: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._path: list[tuple[Turn, int]] = []

    def shared_turns(self, turns: list[Turn]) -> int:
        """Return the number of leading turns that are already in the tree."""
        return sum(
            takewhile(
                bool,
                (turn == path_turn for turn, (path_turn, _) in zip(turns, self._path)),
            )
        )

    def add(
        self,
        conv_id: int | None,
        turns: list[Turn],
        encoded: list[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        """Add a conversation, given the token ids and loss mask of each turn."""
        num_shared = self.shared_turns(turns)
        del self._path[num_shared:]
        for turn, (ids, loss_mask) in zip(turns[num_shared:], encoded[num_shared:]):
            ancestors = (
                path_intervals(self._nodes[self._path[-1][1]]) if self._path else []
            )
            position = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            start, self.tokens = self.tokens, self.tokens + len(ids)
            self._path.append((turn, len(self._nodes)))
            self._nodes.append(
                {
                    "start": start,
                    "end": self.tokens,
                    "ancestors": ancestors,
                    "shared_by": 0,
                }
            )
            self._columns.append(
                (
                    ids,
                    np.arange(position, position + len(ids), dtype=np.int32),
                    loss_mask,
                )
            )
        for _, node_index in self._path:
            self._nodes[node_index]["shared_by"] += 1
        self.conversations.append({"conv_id": conv_id, "last_node": self._path[-1][1]})

    def as_row(self) -> dict:
        """Return the tree as a row matching ``TREE_SCHEMA``."""
        values = (
            *map(np.concatenate, zip(*self._columns)),
            self._nodes,
            self.conversations,
        )
        return dict(zip(TREE_SCHEMA.names, values))


def path_intervals(node: dict) -> list[dict]:
    """Return the token intervals from the root through ``node``, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]

"""Rows of turns to prefix trees of tokens, and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from greenhorn.llm.batches import SLICE_BYTES
from greenhorn.llm.chat.template import ChatTemplate, Turn
from greenhorn.llm.chat.tree import TREE_SCHEMA, PrefixTree, path_intervals
from greenhorn.llm.joins import broadcast_if_few, join_salted
from greenhorn.llm.workers import share
from greenhorn.operators.partitioning import repartition_evenly
from greenhorn.sources.scratch import Scratch

CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)
# A conversation's route takes about 100 bytes in a broadcast.
MAX_BROADCAST_ROUTES = 500_000


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    scratch: Scratch,
    *,
    tree_tokens: int = 32_768,
    lane_size: int = 64,
) -> DataFrame:
    """Merge conversations that open alike into trees, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A tree is a row of ``input_ids``, ``position_ids`` and ``loss_mask``, which holds a shared turn once. Each of its
    ``nodes`` is a turn from ``start`` to ``end``, whose tokens attend to earlier ones of the turn and to the intervals
    of its ``ancestors``; weigh its loss by ``shared_by`` to match separate conversations. ``conversations`` names the
    ``last_node`` of each ``conv_id``.

    A conversation joins a tree if it adds nothing, or if the tree stays within ``tree_tokens``. A shared opening of
    more than half of that is not counted, since a new tree would mostly repeat it. So a tree exceeds ``tree_tokens``
    by at most its longest conversation; none is cut.

    Rows are ordered by turn with nulls last, then by role and text. Every row is a turn, also a repeated one. A null
    role or text is empty, and the rows without an id are one conversation. A conversation has to fit in a row.
    An empty table gives no trees.

    The rows are read twice: for hashes that route each conversation, and then for the texts. Those are shuffled once,
    or twice if more than ``MAX_BROADCAST_ROUTES`` conversations share their first turn with another.
    """
    shared = share(turns.sparkSession, template)
    turns = _normalize_turns(turns)
    hashed = _collect_turns(turns.withColumn("text", xxhash64("text")), ["key"])
    routes = scratch.keep(
        _lanes(scratch.keep(hashed.drop("turns"), "prefixes"), lane_size), "routes"
    )

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, lane = PrefixTree(), None
        for batch in _split_batches(batches):
            rows, finished = batch.to_pylist(), []
            paths = [[Turn(**turn) for turn in row["turns"]] for row in rows]
            distinct = list({turn for path in paths for turn in path})
            encodings = dict(zip(distinct, shared.value.encode(distinct)))
            for row, path in zip(rows, paths):
                encoded, held = [encodings[turn] for turn in path], tree.shared_turns(
                    path
                )
                sizes = [len(ids) for ids, _ in encoded]
                opening = sum(sizes[:held])
                added = sum(sizes[held:])
                room = (
                    tree_tokens
                    - tree.tokens
                    + (opening if 2 * opening > tree_tokens else 0)
                )
                if tree.tokens and (
                    row["lane"] != lane or not held or added > max(room, 0)
                ):
                    finished.append(tree.as_row())
                    tree = PrefixTree()
                tree.add(row["conv_id"], path, encoded)
                lane = row["lane"]
            yield pa.RecordBatch.from_pylist(finished, TREE_SCHEMA)
        if tree.tokens:
            yield pa.RecordBatch.from_pylist([tree.as_row()], TREE_SCHEMA)

    routed = turns.join(broadcast_if_few(routes, MAX_BROADCAST_ROUTES), "key", "left")
    routed = repartition_evenly(
        routed.withColumn("lane", coalesce("lane", xxhash64("key"))), ["lane"]
    )
    ordered = _collect_turns(routed, ["lane", "key"]).sortWithinPartitions(
        "lane", "prefixes", "key"
    )
    return ordered.select("lane", "key.conv_id", "turns").mapInArrow(
        grow, from_arrow_schema(TREE_SCHEMA)
    )


def read_conversations(trees: DataFrame, template: ChatTemplate) -> DataFrame:
    """What the model sees of each ``conv_id``: the ``formatted`` text, its ``turns``, and the ``loss_text``.

    All three are decoded from the tokens that the conversation's last turn attends to.
    """
    shared = share(trees.sparkSession, template)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            rows = []
            for ids, loss, nodes, conversations in zip(*batch.columns):
                ids = ids.values.to_numpy()
                loss = loss.values.to_numpy(zero_copy_only=False)
                for conversation in conversations.as_py():
                    intervals = path_intervals(nodes[conversation["last_node"]].as_py())
                    seen = np.concatenate(
                        [
                            np.arange(interval["start"], interval["end"])
                            for interval in intervals
                        ]
                    )
                    rows.append(
                        {
                            "conv_id": conversation["conv_id"],
                            **shared.value.decode(ids[seen], loss[seen]),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, CONVERSATION_SCHEMA)

    needed = trees.select("input_ids", "loss_mask", "nodes", "conversations")
    return needed.mapInArrow(read, from_arrow_schema(CONVERSATION_SCHEMA))


def _normalize_turns(rows: DataFrame) -> DataFrame:
    """Each ``turn`` with a ``key`` for its conversation, a ``role`` and a ``text``, which are never null."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    return rows.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
        "turn",
        role,
        text,
    )


def _collect_turns(turns: DataFrame, conversation: list[str]) -> DataFrame:
    """For each value of the columns ``conversation``: its ``turns``, and a hash for each of their ``prefixes``."""
    in_order = Window.partitionBy(conversation).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turns = turns.withColumn("depth", row_number().over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn(
        "prefix", bit_xor(xxhash64("depth", "role", "text")).over(so_far)
    )
    steps = sort_array(
        collect_list(struct("depth", "prefix", struct("role", "text").alias("turn")))
    )
    gathered = turns.groupBy(conversation).agg(steps.alias("steps"))
    return gathered.select(
        *conversation,
        col("steps.turn").alias("turns"),
        col("steps.prefix").alias("prefixes"),
    )


def _lanes(conversations: DataFrame, lane_size: int) -> DataFrame:
    """A ``lane`` for each key with relatives, which keeps them together and holds about ``lane_size`` keys at most.

    That is the first turn, unless more conversations share it. Those are split below their longest crowded prefix,
    by the turn that follows it, or by their id if none does. Hashes only route; trees compare the turns themselves.
    """
    steps = conversations.select(
        "key", "prefixes", posexplode("prefixes").alias("depth", "prefix")
    )
    branch = coalesce(get("prefixes", col("depth") + 1), xxhash64("key"))
    steps = steps.select("key", "depth", "prefix", branch.alias("branch"))
    sharing = steps.groupBy("prefix", "depth").count()
    crowded = sharing.where(
        col("count") > when(col("depth") == 0, 1).otherwise(lane_size)
    )
    choices = join_salted(
        steps, crowded, ["prefix", "depth"], size="count", spread_by="key"
    )
    lane = xxhash64("prefix", pmod("branch", ceil(col("count") / lane_size)))
    return choices.groupBy("key").agg(max_by(lane, "depth").alias("lane"))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))

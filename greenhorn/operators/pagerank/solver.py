"""Distributed PageRank solver. Weekly graphs are solved in chunks, each warm-started from the previous chunk."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, zip_longest
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from greenhorn.operators.pagerank.links import USER_RELAY_ID
from greenhorn.operators.pagerank.stopping import StoppingRule, ConvergenceResult
from greenhorn.operators.pagerank.trails import RankIterates
from greenhorn.operators.pagerank.walk import (
    ROUNDS_PER_CHECKPOINT,
    FIXED_POINT_SCALE,
    VERTEX_KEY,
    PowerIteration,
)
from greenhorn.session import cores, bind_to_session, create_fixed_plan_session
from greenhorn.sources.schemas import Table
from greenhorn.sources.scratch import Scratch

log = logging.getLogger(__name__)

GRAPH_KEY = ["tag", "week"]
NODE_KEY = [*GRAPH_KEY, "user_id"]
RANKS = Table(
    "ranks",
    "tag string, week bigint, user_id bigint, pagerank double, scaled double, "
    "start_value double, is_new boolean, rounds bigint, converged boolean",
    tuple(NODE_KEY),
)
# Minimum number of links per iteration that justifies the overhead of a separate task.
MIN_TASK_LINKS = 100_000
# With a single partition, Spark would fuse the iterations and recompute each one for every consumer.
MIN_TASKS = 2
# Up to MAX_LANES weeks share the same rows. Each lane enlarges the query plan and needs LANE_LINKS links to pay off.
MAX_LANES, LANE_LINKS = 8, 100_000


class Graph(NamedTuple):
    """Metadata for one tag's weekly graph: its number of active ``links`` and whether it ``has_relays``.

    ``begun`` is the cumulative link count through this week, including expired links.
    """

    tag: str
    week: int
    links: int
    has_relays: bool
    begun: int


def build_chunks(
    graphs_by_tag: Mapping[str, Sequence[Graph]],
    split_fn: Callable[[Sequence[Graph]], Iterable[list[Graph]]],
) -> list[list[Graph]]:
    """Group graphs into chunks to be solved in order. Chunk i contains each tag's i-th batch from ``split_fn``."""
    return [
        list(chain(*batches))
        for batches in zip_longest(
            *map(split_fn, filter(None, graphs_by_tag.values())), fillvalue=()
        )
    ]


def split_by_link_count(
    graphs: Iterable[Graph], max_links: int
) -> Iterator[list[Graph]]:
    """Split a tag's graphs into batches of at most ``max_links`` links. An oversized graph gets its own batch."""
    batch, num_links = [], 0
    for graph in graphs:
        if batch and num_links + graph.links > max_links:
            yield batch
            batch, num_links = [], 0
        batch.append(graph)
        num_links += graph.links
    yield batch


def start_vectors(users: DataFrame, previous_ranks: DataFrame) -> DataFrame:
    """Return the ``previous`` rank and ``start_value`` for each ``graph`` and ``node`` in ``users``.

    A node starts from its ``pagerank`` in ``previous_ranks``, or from 1/N if it has none. Each graph's values are then
    normalized to sum to 1. The ``nodes`` column holds N.
    """
    previous = col("previous")
    uniform = 1 / col("nodes")
    positive_ranks = previous_ranks.select(
        "graph", "node", col("pagerank").alias("previous")
    ).filter(previous > 0)
    nodes = users.select("graph", "node").join(
        positive_ranks, ["graph", "node"], "left"
    )
    graph_stats = nodes.groupBy("graph").agg(
        count("*").alias("nodes"),
        count_if(previous.isNull()).alias("new"),
        coalesce(
            F.sum((previous * FIXED_POINT_SCALE).cast("long")) / FIXED_POINT_SCALE,
            lit(0.0),
        ).alias("held"),
    )
    start = coalesce(previous, uniform) / (col("held") + col("new") * uniform)
    return nodes.join(broadcast(graph_stats), "graph").select(
        *nodes.columns, "nodes", start.alias("start_value")
    )


class Chunk:
    """A batch of ``graphs``, sorted by tag and week, that are iterated together until the stopping ``rule`` is met.

    Internally, a graph's ID is its index in that order. The number of tasks scales with the link count. Ranks are
    checkpointed to shared storage every few iterations, which bounds the recomputation after an executor is lost.
    """

    def __init__(
        self, spark: SparkSession, graphs: Sequence[Graph], rule: StoppingRule
    ):
        num_links = sum(graph.links for graph in graphs)
        num_tasks = max(
            ceil(num_links / rule.model.task_links),
            min(ceil(num_links / MIN_TASK_LINKS), cores(spark)),
            MIN_TASKS,
        )
        self._spark = create_fixed_plan_session(spark, num_tasks)
        self._graphs = graphs
        self._rule = rule
        weeks_per_tag = len(graphs) // len({graph.tag for graph in graphs})
        self._lanes = min(ceil(num_links / LANE_LINKS), weeks_per_tag, MAX_LANES)
        self._names = self._per_graph(dict(enumerate(graphs)), *GRAPH_KEY)
        self._verdicts: dict[int, ConvergenceResult] = {}

    def solve(
        self,
        links: DataFrame,
        out_weights: DataFrame,
        previous_ranks: DataFrame,
        path: str,
    ) -> list[Graph]:
        """Write the ``RANKS`` rows to ``path`` and return the graphs that did not converge.

        ``previous_ranks`` holds the ``pagerank`` of each ``tag`` and ``user_id`` before this chunk.
        """
        model = self._rule.model
        has_relays = any(graph.has_relays for graph in self._graphs)
        initial_ranks = previous_ranks.selectExpr(
            "tag", "user_id AS node", "pagerank"
        ).join(self._names, "tag")
        agg_exprs = [F.sum(name).alias(name) for name in ("out_weight", "links")]
        with Scratch(self._spark) as scratch:
            vertices = scratch.keep(
                self._in_each_graph(out_weights).groupBy(VERTEX_KEY).agg(*agg_exprs),
                "vertices",
            )
            users = vertices.filter(col("relay") == USER_RELAY_ID)
            with PowerIteration(
                self._in_each_graph(links),
                vertices,
                self._lanes,
                has_relays,
                model,
                scratch,
            ) as power_iteration:
                ranks = self._iterate(
                    power_iteration, start_vectors(users, initial_ranks), scratch
                )
                if self._rule.carries:
                    ranks = self._hand_on(ranks, power_iteration, users, scratch)
            convergence = self._per_graph(self._verdicts, "rounds", "converged")
            derived_cols = {
                "user_id": "node",
                "scaled": expr("pagerank * nodes"),
                "is_new": isnull("previous"),
            }
            output = (
                ranks.join(self._names, "graph")
                .join(convergence, "graph")
                .withColumns(derived_cols)
            )
            output.select(RANKS.columns).write.parquet(path)
        return [
            self._graphs[graph_id]
            for graph_id, result in self._verdicts.items()
            if not result.converged
        ]

    def _iterate(
        self, power_iteration: PowerIteration, start: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the :func:`start_vectors` with each node's final ``pagerank``. Converged graphs exit the loop early.

        If the rule's ``carries`` flag is set, a graph that does not converge falls back to its previous ranks.
        """
        start = scratch.keep(start, "start_vectors")
        max_rounds = self._rule.model.max_rounds
        ranks, final_ranks, rounds_done = (
            start.withColumnRenamed("start_value", "pagerank"),
            [],
            0,
        )
        while ranks is not None:
            rounds = min(ROUNDS_PER_CHECKPOINT, max_rounds - rounds_done)
            iterates = RankIterates(
                scratch.keep(power_iteration.follow(ranks, rounds), "trails")
            )
            results, rounds_done = (
                self._rule.verdicts(iterates, rounds_done, rounds),
                rounds_done + rounds,
            )
            active = {
                graph_id: result.mix
                for graph_id, result in results.items()
                if not result.converged and rounds_done < max_rounds
            }
            if stopped := {
                graph_id: result.mix
                for graph_id, result in results.items()
                if graph_id not in active
            }:
                final_ranks.append(iterates.mixed(stopped).drop("nodes"))
            ranks = iterates.mixed(active) if active else None
            self._verdicts |= results
            log.info(
                "after round %d, %d of %d graphs go on",
                rounds_done,
                len(active),
                len(self._graphs),
            )

        solved = start.join(reduce(DataFrame.union, final_ranks), ["graph", "node"])
        failed_ids = [
            graph_id
            for graph_id, result in results.items()
            if self._rule.carries and not result.converged
        ]
        fallback = coalesce("previous", lit(0.0))
        return solved.withColumn(
            "pagerank",
            when(_graph_id_filter(failed_ids), fallback).otherwise(col("pagerank")),
        )

    def _hand_on(
        self,
        ranks: DataFrame,
        power_iteration: PowerIteration,
        users: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        """Warm-start each week from the previous one, given ``ranks`` that all started from the pre-chunk ranks.

        Weeks are re-solved in parallel for as long as their predecessor's ranks change. After k passes, a tag's first
        k weeks are final. The rest stabilize much sooner, since iterating removes most of the start vector's influence.
        """
        stale_ids = self._following(range(len(self._graphs)))
        ranks = scratch.keep(ranks, "ranks") if stale_ids else ranks
        while stale_ids:
            start = start_vectors(
                users.filter(_graph_id_filter(stale_ids)),
                ranks.withColumn("graph", col("graph") + 1),
            )
            old_ranks = ranks.selectExpr("graph", "node", "pagerank AS old")
            recomputed = self._iterate(power_iteration, start, scratch).join(
                old_ranks, ["graph", "node"]
            )
            merged = scratch.keep(
                recomputed.unionByName(
                    ranks.filter(~_graph_id_filter(stale_ids)), allowMissingColumns=True
                ),
                "ranks",
            )
            changed = merged.filter(
                F.abs(col("pagerank") - col("old"))
                > col("old") * self._rule.model.tolerance
            )
            ranks = merged.drop("old")
            stale_ids = self._following(
                [
                    graph_id
                    for (graph_id,) in changed.select("graph").distinct().collect()
                ]
            )
        return ranks

    def _following(self, graph_ids: Collection[int]) -> list[int]:
        """Return the ID of each graph's successor within the same tag, where there is one."""
        tags = [*(graph.tag for graph in self._graphs), None]
        return [
            graph_id + 1
            for graph_id in graph_ids
            if tags[graph_id + 1] == tags[graph_id]
        ]

    def _in_each_graph(self, df: DataFrame) -> DataFrame:
        """Expand each row to one per ``graph`` of the same ``tag`` whose week is between ``since`` and ``until``."""
        weeks = [graph.week for graph in self._graphs]
        in_range = bind_to_session(self._spark, df).filter(
            f"since <= {max(weeks)} AND until >= {min(weeks)}"
        )
        return in_range.join(self._names, "tag").filter("week BETWEEN since AND until")

    def _per_graph(
        self, records: Mapping[int, Graph | ConvergenceResult], *fields: str
    ) -> DataFrame:
        columns = {
            name: [getattr(record, name) for record in records.values()]
            for name in fields
        }
        return broadcast(
            self._spark.createDataFrame(pa.table({"graph": list(records), **columns}))
        )


def _graph_id_filter(graph_ids: Collection[int]) -> Column:
    return expr(
        f"graph IN ({', '.join(map(str, graph_ids))})" if graph_ids else "false"
    )

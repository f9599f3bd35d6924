"""PageRank power iteration over many graphs at once. Each iteration is one join and one aggregation, with one shuffle.

Links are partitioned by source and cached. Inflow is summed by target with map-side partial aggregation, which leaves
it partitioned for the next iteration's join. High-degree nodes are salted: their links are split into buckets
(``portion``) and their row is replicated to each. Flows are summed as fixed-point integers, so the ranks depend neither
on the number of tasks nor on the summation order.

Graphs of consecutive weeks have nearly the same nodes and links, so several are packed into a *bundle* of shared rows,
with one column group (*lane*) per graph. A lane is null where its graph lacks the node or the link, or has converged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from greenhorn.functions.arrays import with_pushdown_barrier
from greenhorn.operators.pagerank.links import USER_RELAY_ID
from greenhorn.settings import PageRankSettings
from greenhorn.sources.scratch import Scratch

# Ranks sum to 1, so they fit in 64-bit integers at this scale.
FIXED_POINT_SCALE = 2.0**61
ROUNDS_PER_CHECKPOINT = 8
STEPS = range(ROUNDS_PER_CHECKPOINT + 1)
# A node's inflow is tracked per path length, from both the input ranks and a uniform distribution.
SOURCES = ("ranks", "even")
FROM_RANKS, FROM_EVEN = ([f"{source}_{step}" for step in STEPS] for source in SOURCES)
VERTEX_KEY = ["graph", "node", "relay"]
BUNDLE_VERTEX_KEY = ["bundle", "node", "relay"]
# Number of salt buckets of a high-degree node's links that fit in one task.
PORTIONS_PER_TASK = 8
EXPLODE_PORTIONS_EXPR = "explode(sequence(0, portions - 1))"
LANE_VALUE_TEMPLATE = "if(lane = {lane}, {name}, NULL)"


class PowerIteration:
    """Propagate rank along the ``links`` of numbered graphs, packed into bundles of ``num_lanes``.

    Each link carries a share of its source's rank. ``vertices`` is a materialized table with the ``out_weight`` and
    number of ``links`` per ``VERTEX_KEY``. Salted vertices are broadcast; there are at most ``PORTIONS_PER_TASK`` of
    them per task.

    Use as a context manager to cache the links on the executors. Lost partitions are reread from ``scratch``.
    """

    def __init__(
        self,
        links: DataFrame,
        vertices: DataFrame,
        num_lanes: int,
        has_relays: bool,
        model: PageRankSettings,
        scratch: Scratch,
    ):
        self._lanes = range(num_lanes)
        bucket_size = ceil(model.task_links / PORTIONS_PER_TASK)
        agg_exprs = F.sum("links").alias("links"), *self._sums(
            LANE_VALUE_TEMPLATE, ["out_weight"]
        )
        sources = self._in_bundles(vertices).groupBy(BUNDLE_VERTEX_KEY).agg(*agg_exprs)
        self._busy = None
        if not vertices.filter(col("links") * num_lanes > bucket_size).isEmpty():
            hot_keys = sources.filter(col("links") > bucket_size).selectExpr(
                *BUNDLE_VERTEX_KEY, f"ceil(links / {bucket_size}) AS portions"
            )
            self._busy = broadcast(scratch.keep(hot_keys, "busy"))
        self._source = (
            BUNDLE_VERTEX_KEY if self._busy is None else [*BUNDLE_VERTEX_KEY, "portion"]
        )
        shares = scratch.keep(
            self._with_shares(links, sources, model.damping), "shares"
        )
        self._links = shares.repartition(*self._source)

        self._from_users = self._links.filter(f"relay = {USER_RELAY_ID}")
        self._from_relays = (
            self._links.filter(f"relay > {USER_RELAY_ID}").hint("shuffle_hash")
            if has_relays
            else None
        )
        flow_template = "bigint(lane{lane}_{name} * lane{lane}_share)"
        self._at_start, self._along_links = self._sums(LANE_VALUE_TEMPLATE), self._sums(
            flow_template
        )
        self._past_relays = self._sums(
            f"if(tar IS NULL, lane{{lane}}_{{name}}, {flow_template})"
        )
        self._by_step = [
            expr(f"sum(if(step = {n}, {name}, 0)) AS {name}_{n}")
            for name in SOURCES
            for n in STEPS
        ]

    def __enter__(self) -> PowerIteration:
        self._links.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._links.unpersist()

    def follow(self, ranks: DataFrame, num_iterations: int) -> DataFrame:
        """Run ``num_iterations`` and return ``FROM_RANKS`` and ``FROM_EVEN`` per ``graph`` and ``node``.

        ``ranks`` holds each node's ``pagerank`` and its graph's number of ``nodes``. An iteration shuffles only the
        inflow of the nodes it reaches. The next iteration and the final result both reuse that shuffle, so all
        iterations run as one Spark job and none carries the results of earlier ones.
        """
        initial_exprs = (
            f"bigint(pagerank * {FIXED_POINT_SCALE}D) AS ranks",
            f"bigint({FIXED_POINT_SCALE}D / nodes) AS even",
        )
        # Without the barrier, Spark would drop the constant join key and reshuffle the links by the remaining keys.
        initial_df = ranks.withColumn(
            "relay", with_pushdown_barrier(lit(USER_RELAY_ID).cast("long"))
        ).selectExpr(*VERTEX_KEY, *initial_exprs)
        steps = [
            _sum_inflows(self._in_bundles(initial_df), "node", "relay", self._at_start)
        ]
        for _ in range(num_iterations):
            steps.append(self._round(steps[-1]))
        all_steps = reduce(
            DataFrame.union,
            (df.selectExpr("*", f"{step} AS step") for step, df in enumerate(steps)),
        )

        stack_args = ", ".join(
            f"{lane}, lane{lane}_ranks, lane{lane}_even" for lane in self._lanes
        )
        unpivoted = all_steps.selectExpr(
            *BUNDLE_VERTEX_KEY,
            "step",
            f"stack({len(self._lanes)}, {stack_args}) AS (lane, ranks, even)",
        )
        step_totals = (
            unpivoted.filter("ranks IS NOT NULL")
            .groupBy(*BUNDLE_VERTEX_KEY, "lane")
            .agg(*self._by_step)
        )
        return step_totals.selectExpr(
            f"bundle * {len(self._lanes)} + lane AS graph",
            "node",
            *FROM_RANKS,
            *FROM_EVEN,
        )

    def _round(self, ranks: DataFrame) -> DataFrame:
        """Propagate ``ranks`` once and return each user's inflow. Relays forward theirs in the same iteration."""
        sources = self._with_portion(ranks, EXPLODE_PORTIONS_EXPR).hint("shuffle_hash")
        inflows = _sum_inflows(
            self._from_users.join(sources, self._source),
            "tar",
            "tar_relay",
            self._along_links,
        )
        if self._from_relays is None:
            return inflows
        sources = self._with_portion(
            inflows, EXPLODE_PORTIONS_EXPR, f"relay > {USER_RELAY_ID}"
        )
        flows = sources.join(self._from_relays, self._source, "left").filter(
            f"tar IS NOT NULL OR relay = {USER_RELAY_ID}"
        )
        return _sum_inflows(
            flows,
            "coalesce(tar, node)",
            "coalesce(tar_relay, relay)",
            self._past_relays,
        )

    def _with_shares(
        self, links: DataFrame, sources: DataFrame, damping: float
    ) -> DataFrame:
        """Compute each link's share of its source's rank per lane, summing the weights of duplicate links."""
        out_links = links.selectExpr(
            "graph", "src AS node", "src_relay AS relay", "tar", "tar_relay", "weight"
        )
        weight_sums = self._sums(LANE_VALUE_TEMPLATE, ["weight"])
        merged = (
            self._in_bundles(out_links)
            .groupBy(*BUNDLE_VERTEX_KEY, "tar", "tar_relay")
            .agg(*weight_sums)
        )
        salted = self._with_portion(merged, "pmod(xxhash64(tar, tar_relay), portions)")
        joined = salted.join(
            self._with_portion(sources, EXPLODE_PORTIONS_EXPR).hint("shuffle_hash"),
            self._source,
        )
        share_template = f"if(relay = {USER_RELAY_ID}, try_divide({damping}D * {{0}}_weight, {{0}}_out_weight), {{0}}_weight)"
        share_exprs = [
            f"{share_template.format(f'lane{lane}')} AS lane{lane}_share"
            for lane in self._lanes
        ]
        return joined.selectExpr(*self._source, "tar", "tar_relay", *share_exprs)

    def _with_portion(
        self, df: DataFrame, salt_expr: str, source_filter: str = "true"
    ) -> DataFrame:
        """Add the salt column ``portion``, unless no source needs salting."""
        if self._busy is None:
            return df
        with_counts = df.join(
            self._busy.filter(source_filter), BUNDLE_VERTEX_KEY, "left"
        ).fillna(1, "portions")
        return with_counts.withColumn("portion", expr(salt_expr))

    def _in_bundles(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            f"graph div {len(self._lanes)} AS bundle",
            f"graph % {len(self._lanes)} AS lane",
        )

    def _sums(
        self, value_template: str, names: Sequence[str] = SOURCES
    ) -> list[Column]:
        """Build one sum per name and lane. ``value_template`` is SQL with ``name`` and ``lane`` placeholders."""
        sum_template = f"sum({value_template}) AS lane{{lane}}_{{name}}"
        return [
            expr(sum_template.format(name=name, lane=lane))
            for name in names
            for lane in self._lanes
        ]


def _sum_inflows(
    flows: DataFrame, node_expr: str, relay_expr: str, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate ``flows`` by bundle, target node and target relay."""
    return flows.groupBy(
        "bundle", expr(f"{node_expr} AS node"), expr(f"{relay_expr} AS relay")
    ).agg(*agg_exprs)

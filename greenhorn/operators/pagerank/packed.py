"""In-memory PageRank for many bounded-size graphs, partitioned into runs of weeks so that iterations need no shuffle.

Distributing a graph across tasks shuffles its ranks on every iteration and persists them at every checkpoint. When
there are enough graphs to parallelize over, each run's links are instead sent to a single task, which packs them into
arrays and writes only the final ranks. Propagation, iterates and stopping rules match the distributed solver, so both
produce the same ranks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from greenhorn.operators.pagerank.links import USER_RELAY_ID
from greenhorn.operators.pagerank.solver import GRAPH_KEY, MIN_TASK_LINKS, RANKS, Graph
from greenhorn.operators.pagerank.stopping import StoppingRule
from greenhorn.operators.pagerank.trails import PackedRankIterates
from greenhorn.operators.pagerank.walk import ROUNDS_PER_CHECKPOINT, FIXED_POINT_SCALE
from greenhorn.operators.partitioning import TASK_WAVES
from greenhorn.session import cores
from greenhorn.settings import PageRankSettings

# Fewer graphs than this would underutilize even a small cluster, so they use the distributed solver instead.
MIN_GRAPHS = 8
BATCH_ROWS = 1 << 16


def select_packable_graphs(
    graphs: Iterable[Graph], model: PageRankSettings
) -> set[Graph]:
    """Return the ``graphs`` that fit in a single task, or an empty set if fewer than ``MIN_GRAPHS`` do."""
    packable = {graph for graph in graphs if graph.links <= model.packed_links}
    return packable if len(packable) >= MIN_GRAPHS else set()


def split_into_runs(
    graphs: Iterable[Graph], held_links: int, followed_links: float
) -> list[list[Graph]]:
    """Split each tag's weeks into runs of at most ``held_links`` distinct links and ``followed_links`` across weeks."""
    runs: list[list[Graph]] = []
    for graph in graphs:
        candidate = [*runs[-1], graph] if runs else [graph]
        fits_in_memory = (
            candidate[0].links + graph.begun - candidate[0].begun <= held_links
        )
        if (
            runs
            and candidate[0].tag == graph.tag
            and fits_in_memory
            and sum(g.links for g in candidate) <= followed_links
        ):
            runs[-1] = candidate
        else:
            runs.append([graph])
    return runs


def solve_packed(
    graphs: Sequence[Graph],
    rule: StoppingRule,
    links: DataFrame,
    previous_ranks: DataFrame,
    path: str,
    requested_nodes: DataFrame | None = None,
) -> list[Graph]:
    """Like :meth:`Chunk.solve`, but with one task per run. If ``rule.carries``, a tag's graphs must form a single run.

    If ``requested_nodes`` is given, other nodes are written only for each tag's last graph and for unconverged graphs.
    """
    spark = links.sparkSession
    total_links = sum(graph.links for graph in graphs)
    max_run_links = (
        total_links
        if rule.carries
        else max(total_links / (TASK_WAVES * cores(spark)), MIN_TASK_LINKS)
    )
    runs = sorted(
        split_into_runs(graphs, rule.model.packed_links, max_run_links),
        key=lambda run: -sum(g.links for g in run),
    )
    run_bounds = [
        {"run": i, "tag": run[0].tag, "first": run[0].week, "last": run[-1].week}
        for i, run in enumerate(runs)
    ]
    run_bounds = broadcast(
        spark.createDataFrame(pa.Table.from_pylist(run_bounds)).withColumn(
            "run", col("run").cast("int")
        )
    )

    link_exprs = (
        "src",
        "int(src_relay) AS src_relay",
        "tar",
        "int(tar_relay) AS tar_relay",
        "int(reach) AS reach",
        "weight",
    )
    run_links = links.join(run_bounds, "tag").filter("since <= last AND until >= first")
    run_links = run_links.selectExpr(
        "run", "int(since) AS since", "int(least(until, last)) AS until", *link_exprs
    )
    initial_ranks = (
        previous_ranks.join(run_bounds, "tag")
        .filter("pagerank > 0")
        .selectExpr("run", "user_id AS src", "pagerank")
    )
    task_input = run_links.unionByName(initial_ranks.dropna(), allowMissingColumns=True)
    full_output_graphs = set(
        graphs
        if requested_nodes is None
        else {graph.tag: graph for graph in graphs}.values()
    )
    if requested_nodes is not None:
        run_requests = requested_nodes.join(run_bounds, "tag").filter(
            "week BETWEEN first AND last"
        )
        run_requests = run_requests.selectExpr(
            "run", "int(week) AS since", "user_id AS src"
        )
        task_input = task_input.unionByName(
            run_requests.dropna(), allowMissingColumns=True
        )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        run = _PackedRun(chain([first_batch], batches), rule)
        for graph in runs[first_batch["run"][0].as_py()]:
            yield from run.ranks(graph, graph in full_output_graphs).to_batches(
                BATCH_ROWS
            )

    task_input.repartitionById(len(runs), "run").mapInArrow(
        solve_partition, RANKS.ddl
    ).write.parquet(path)
    unconverged = (
        spark.read.schema(RANKS.ddl)
        .parquet(path)
        .filter("NOT converged")
        .select(GRAPH_KEY)
        .distinct()
        .collect()
    )
    return [graph for graph in graphs if (graph.tag, graph.week) in unconverged]


class _PackedRun:
    """A run's links, previous ranks and requested nodes as arrays. Users are indexed in ID order, then relays."""

    def __init__(self, batches: Iterable[pa.RecordBatch], rule: StoppingRule):
        links, nodes = _read_links_and_nodes(batches)
        previous_ranks = nodes.filter(nodes["pagerank"].is_valid())
        requested_nodes = nodes.filter(nodes["pagerank"].is_null())
        self._wanted = requested_nodes["src"].to_numpy()
        self._wanted_in = requested_nodes["since"].to_numpy()
        ids, endpoints = _factorize(links.pop("src"), links.pop("tar"))
        relays = (
            links.pop(name).astype(np.int64) for name in ("src_relay", "tar_relay")
        )
        vertices, endpoints = _factorize(
            *(endpoint + relay * len(ids) for endpoint, relay in zip(endpoints, relays))
        )
        pairs, pair_idx = np.unique(
            endpoints[0].astype(np.int64) * len(vertices) + endpoints[1],
            return_inverse=True,
        )
        self._pair, self._src, self._tar = (
            arr.astype(np.int32) for arr in (pair_idx, *np.divmod(pairs, len(vertices)))
        )
        self._since, self._until, self._weight, self._reach = map(
            links.pop, ("since", "until", "weight", "reach")
        )
        self._rule = rule
        self._vertices = len(vertices)
        self._users = ids[vertices[vertices // len(ids) == USER_RELAY_ID]]

        _, user_idx, previous_idx = np.intersect1d(
            self._users, previous_ranks["src"].to_numpy(), return_indices=True
        )
        self._previous = np.zeros(len(self._users))
        self._previous[user_idx] = previous_ranks["pagerank"].to_numpy()[previous_idx]
        pa.default_memory_pool().release_unused()

    def ranks(self, graph: Graph, include_all: bool = True) -> pa.Table:
        """Solve the run's next graph and return its ``RANKS`` rows.

        Only requested nodes are returned, unless ``include_all`` is set or the graph does not converge.
        """
        rule, (is_node, packed_graph) = self._rule, self._flows(graph.week)
        previous = self._previous[is_node]
        nodes = packed_graph.nodes
        max_rounds = rule.model.max_rounds
        is_new, uniform = previous <= 0, 1 / nodes
        start = np.where(is_new, uniform, previous) / (
            _to_int64(previous * FIXED_POINT_SCALE).sum() / FIXED_POINT_SCALE
            + is_new.sum() * uniform
        )

        ranks = start
        from_uniform = packed_graph.follow(np.full(nodes, FIXED_POINT_SCALE / nodes))
        rounds = 0
        converged = False
        while not converged and rounds < max_rounds:
            iterates = PackedRankIterates(
                packed_graph.follow(ranks * FIXED_POINT_SCALE), from_uniform
            )
            mix, rounds, converged = rule.verdict(
                iterates, rounds, min(ROUNDS_PER_CHECKPOINT, max_rounds - rounds)
            )
            ranks = iterates.mixed(mix)
            del iterates
        if rule.carries:
            ranks = ranks if converged else previous
            self._previous[~is_node], self._previous[is_node] = 0, ranks

        graph_values = {
            "tag": graph.tag,
            "week": graph.week,
            "rounds": rounds,
            "converged": converged,
        }
        node_columns = {
            "user_id": self._users[is_node],
            "pagerank": ranks,
            "scaled": ranks * nodes,
            "start_value": start,
        }
        columns = (
            {name: pa.repeat(value, nodes) for name, value in graph_values.items()}
            | node_columns
            | {"is_new": is_new}
        )
        table = pa.table(columns).select(RANKS.columns)
        if include_all or not converged:
            return table
        return table.filter(
            np.isin(
                node_columns["user_id"], self._wanted[self._wanted_in == graph.week]
            )
        )

    def _flows(self, week: int) -> tuple[np.ndarray, _PackedGraph]:
        """Return a mask of the users that are nodes in ``week``, and the graph of that week's active links."""
        src, tar, weights, out_weights = self._merged(week)
        damped = (
            self._rule.model.damping
            * weights
            / np.where(out_weights, out_weights, np.inf)[src]
        )
        transition_weights = np.where(src < len(self._users), damped, weights)

        is_vertex = np.zeros(self._vertices, bool)
        is_vertex[src] = is_vertex[tar] = True
        dense_idx = np.cumsum(is_vertex) - 1
        is_node = is_vertex[: len(self._users)]
        return is_node, _PackedGraph(
            dense_idx[src],
            dense_idx[tar],
            transition_weights,
            int(is_node.sum()),
            int(is_vertex.sum()),
        )

    def _merged(self, week: int) -> tuple[np.ndarray, ...]:
        """Merge a week's parallel links and return their sources, targets and weights, plus each vertex's out-weight."""
        is_active = (self._since <= week) & (week <= self._until)
        pair_idx = self._pair[is_active]
        weight = self._weight[is_active]
        out_weights = _sum_by_index(
            self._src[pair_idx], weight * self._reach[is_active], self._vertices
        )
        is_active_pair = np.bincount(pair_idx, minlength=len(self._src)) > 0
        return (
            self._src[is_active_pair],
            self._tar[is_active_pair],
            _sum_by_index(pair_idx, weight, len(self._src))[is_active_pair],
            out_weights,
        )


class _PackedGraph:
    """One graph's links, sorted by source. The first ``nodes`` vertices are users and the rest are relays."""

    def __init__(
        self,
        src: np.ndarray,
        tar: np.ndarray,
        transition_weights: np.ndarray,
        nodes: int,
        num_vertices: int,
    ):
        self.nodes, self._vertices = nodes, num_vertices
        self._hops = list(
            zip(
                *(
                    np.split(values, [np.searchsorted(src, nodes)])
                    for values in (src, tar, transition_weights)
                )
            )
        )

    def follow(self, initial_mass: np.ndarray) -> np.ndarray:
        """Propagate ``initial_mass`` like :meth:`PowerIteration.follow`, returning one row of user values per step."""
        steps = np.empty((ROUNDS_PER_CHECKPOINT + 1, self.nodes), np.int64)
        steps[0] = _to_int64(initial_mass)
        for step in range(ROUNDS_PER_CHECKPOINT):
            received = np.zeros(self._vertices, np.int64)
            for source_mass, (src, tar, transition_weights) in zip(
                (steps[step], received), self._hops
            ):
                np.add.at(
                    received, tar, _to_int64(source_mass[src] * transition_weights)
                )
            steps[step + 1] = received[: self.nodes]
        return steps


def _read_links_and_nodes(
    batches: Iterable[pa.RecordBatch],
) -> tuple[dict[str, np.ndarray], pa.Table]:
    """Split batches into link columns and node rows. No batch is retained, so each column can be freed after use."""
    links, nodes = [], []
    for batch in batches:
        link_batch = batch.drop_columns(["run", "pagerank"]).filter(
            batch["tar"].is_valid()
        )
        links.append(
            {name: np.array(link_batch[name]) for name in link_batch.column_names}
        )
        nodes.append(
            batch.select(["src", "since", "pagerank"]).filter(batch["tar"].is_null())
        )
    columns = {
        name: np.concatenate([part.pop(name) for part in links])
        for name in list(links[0])
    }
    return columns, pa.Table.from_batches(nodes)


def _factorize(*columns: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct values of ``columns`` and each column's indices into them. Deduplicates before sorting."""
    distinct = pc.unique(pa.chunked_array(columns)).sort()
    return distinct.to_numpy(), [
        pc.index_in(column, distinct).to_numpy() for column in columns
    ]


def _to_int64(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int64)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, values)
    return totals

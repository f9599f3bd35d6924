"""Power iteration checkpoints, which hold each node's rank after each of the most recent iterations (its iterates).

In each iteration, rank mass that does not follow a link teleports uniformly to all nodes in the graph. That amount is a
graph-wide aggregate, and computing it would cost one Spark job per iteration. Because the update is linear, the power
iteration instead omits teleportation and also propagates a uniform vector. The teleport terms are added back here, from
totals aggregated once per checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from greenhorn.operators.pagerank.walk import FROM_EVEN, FROM_RANKS, STEPS

# A node's initial rank, followed by its rank after each iteration.
ITERATE_COLUMNS = [f"rank_{step}" for step in STEPS]


class RankIterates:
    """The materialized output of :meth:`PowerIteration.follow`. Only a few totals per graph are collected and broadcast."""

    def __init__(self, propagated: DataFrame):
        self._followed = propagated
        sums_expr = F.expr(
            f"array({', '.join(f'sum({name})' for name in FROM_RANKS + FROM_EVEN)})"
        )
        totals = propagated.groupBy("graph").agg(count("*"), sums_expr).collect()
        self.nodes = {graph_id: num_nodes for graph_id, num_nodes, _ in totals}
        self._recipes = {
            graph_id: _recipes(*np.split(np.array(sums, float), 2))
            for graph_id, _, sums in totals
        }

    def ranks(self) -> DataFrame:
        """Return each ``graph`` and ``node`` with the graph's node count (``nodes``) and the ``ITERATE_COLUMNS``."""
        last_weights = {
            graph_id: coefficients[-1, STEPS[-1] : -1]
            for graph_id, coefficients in self._recipes.items()
        }
        teleport_terms = [
            [
                f"weights[{len(STEPS) - step + lag}] * {FROM_EVEN[lag]}"
                for lag in range(step)
            ]
            for step in STEPS
        ]
        rank_exprs = [
            " + ".join([f"weights[0] * {name}", *terms])
            for name, terms in zip(FROM_RANKS, teleport_terms)
        ]
        return self._combined(last_weights, dict(zip(ITERATE_COLUMNS, rank_exprs)))

    def mixed(self, mixes: Mapping[int, np.ndarray]) -> DataFrame:
        """Like :meth:`ranks` for the graphs in ``mixes``, but with ``pagerank`` as the weighted sum of the iterates."""
        weights = {
            graph_id: mix @ self._recipes[graph_id] for graph_id, mix in mixes.items()
        }
        terms = [
            f"weights[{i}] * {name}" for i, name in enumerate(FROM_RANKS + FROM_EVEN)
        ]
        return self._combined(weights, {"pagerank": " + ".join(terms)})

    def _combined(
        self, weights: Mapping[int, np.ndarray], column_exprs: Mapping[str, str]
    ) -> DataFrame:
        per_graph = {
            "graph": list(weights),
            "nodes": [*map(self.nodes.get, weights)],
            "weights": [*weights.values()],
        }
        weights_df = broadcast(
            self._followed.sparkSession.createDataFrame(pa.table(per_graph))
        )
        joined = self._followed.join(weights_df, "graph")
        return joined.selectExpr(
            "graph",
            "node",
            "nodes",
            *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
        )


class PackedRankIterates:
    """In-memory :class:`RankIterates` for one graph, from arrays with one row per step. Uses the same summation order."""

    def __init__(self, from_ranks: np.ndarray, from_uniform: np.ndarray):
        self.nodes = from_ranks.shape[1]
        self._from_ranks = from_ranks
        self._from_even = from_uniform
        self._recipes = _recipes(
            from_ranks.sum(axis=1).astype(float), from_uniform.sum(axis=1).astype(float)
        )

    def ranks(self) -> list[np.ndarray]:
        """Return one array of node ranks for each of the ``ITERATE_COLUMNS``."""
        rank_weight, *teleport_weights = self._recipes[-1, STEPS[-1] : -1]
        return [
            _weighted_sum(
                [rank_weight, *teleport_weights[STEPS[-1] - n :]],
                [self._from_ranks[n], *self._from_even[:n]],
            )
            for n in STEPS
        ]

    def mixed(self, mix: np.ndarray) -> np.ndarray:
        """Return each node's rank as the sum of its iterates weighted by ``mix``."""
        return _weighted_sum(mix @ self._recipes, [*self._from_ranks, *self._from_even])


def _weighted_sum(weights: Iterable[float], rows: Iterable[np.ndarray]) -> np.ndarray:
    return sum(weight * row for weight, row in zip(weights, rows, strict=True))


def _recipes(rank_totals: np.ndarray, uniform_totals: np.ndarray) -> np.ndarray:
    """Compute each iterate's coefficients for the ``FROM_RANKS`` and ``FROM_EVEN`` columns, given their totals.

    Each iteration shifts all coefficients by one step, then adds the teleport mass needed for the ranks to sum to 1.
    """
    rank_coeffs = np.eye(len(STEPS)) / rank_totals[0]
    uniform_coeffs = np.zeros((len(STEPS), len(STEPS)))
    for step in STEPS[1:]:
        uniform_coeffs[step, 1:] = uniform_coeffs[step - 1, :-1]
        uniform_coeffs[step, 0] = (
            1 - rank_coeffs[step] @ rank_totals - uniform_coeffs[step] @ uniform_totals
        ) / uniform_totals[0]
    return np.hstack([rank_coeffs, uniform_coeffs])

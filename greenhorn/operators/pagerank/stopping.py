"""Stopping rules that decide at each checkpoint which graphs have converged and which ranks the rest resume from.

Spark aggregates the deltas between each graph's successive iterates. From these few statistics, a rule chooses the
graph's ``mix``: the weights of the linear combination of iterates that gives each node's rank.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F

from greenhorn.operators.pagerank.trails import (
    ITERATE_COLUMNS,
    PackedRankIterates,
    RankIterates,
)
from greenhorn.settings import PageRankSettings

DELTA_EXPRS = [f"({after} - {before})" for before, after in pairwise(ITERATE_COLUMNS)]
# Each graph is aggregated in buckets of about this many nodes, sorted by user. This fixes the floating-point summation
# order, so the resulting mix is identical on any cluster.
NODES_PER_PART = 1_000_000
RIDGE = 1e-13


class ConvergenceResult(NamedTuple):
    """A graph's iterate weights (``mix``), the number of ``rounds`` used, and whether it has ``converged``."""

    mix: np.ndarray
    rounds: int
    converged: bool


class StoppingRule(ABC):
    """Base class for convergence checks based on the sums and maxima of SQL expressions over a graph's iterates."""

    # Whether each week warm-starts from the previous one, and keeps those ranks if it does not converge.
    carries: bool

    def __init__(
        self, model: PageRankSettings, sum_exprs: list[str], max_exprs: list[str]
    ):
        self.model = model
        self._measures = [
            f"CAST(array({', '.join(f'{agg_func}({expr})' for expr in exprs)}) AS array<double>)"
            for agg_func, exprs in (("sum", sum_exprs), ("max", max_exprs))
        ]

    def verdicts(
        self, iterates: RankIterates, prior_rounds: int, new_rounds: int
    ) -> dict[int, ConvergenceResult]:
        """Check each graph's ``new_rounds`` iterations in ``iterates``, stopping at the first one that converges."""
        return {
            graph_id: self._verdict(
                iterates.nodes[graph_id], sums, maxima, prior_rounds, new_rounds
            )
            for graph_id, sums, maxima in self._summed_up(iterates)
        }

    def verdict(
        self, iterates: PackedRankIterates, prior_rounds: int, new_rounds: int
    ) -> ConvergenceResult:
        """Like :meth:`verdicts`, for a single in-memory graph. All of its nodes are aggregated as one bucket."""
        ranks = iterates.ranks()
        deltas = [after - before for before, after in pairwise(ranks)]
        return self._verdict(
            iterates.nodes, *self._measured(deltas, ranks[-1]), prior_rounds, new_rounds
        )

    def _verdict(
        self,
        num_nodes: int,
        sums: np.ndarray,
        maxima: np.ndarray,
        prior_rounds: int,
        new_rounds: int,
    ) -> ConvergenceResult:
        converged = self._is_settled(num_nodes, sums, maxima)[:new_rounds]
        rounds = int(converged.argmax()) + 1 if converged.any() else new_rounds
        should_continue = (
            not converged.any() and prior_rounds + rounds < self.model.max_rounds
        )
        return ConvergenceResult(
            self._best_guess(sums) if should_continue else _one_hot(rounds),
            prior_rounds + rounds,
            bool(converged.any()),
        )

    def _summed_up(
        self, iterates: RankIterates
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ranks = iterates.ranks().withColumn(
            "part", F.expr(f"pmod(xxhash64(node), ceil(nodes / {NODES_PER_PART}))")
        )
        buckets = (
            ranks.repartition("graph", "part")
            .sortWithinPartitions("node")
            .groupBy("graph", "part")
        )
        for graph_id, rows in groupby(
            sorted(buckets.agg(*map(F.expr, self._measures)).collect()),
            lambda row: row.graph,
        ):
            sums, maxima = zip(*(row[-2:] for row in rows))
            yield graph_id, np.sum(sums, axis=0), np.max(maxima, axis=0)

    @abstractmethod
    def _measured(
        self, deltas: list[np.ndarray], last_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the sums and maxima from NumPy arrays."""

    @abstractmethod
    def _is_settled(
        self, num_nodes: int, sums: np.ndarray, maxima: np.ndarray
    ) -> np.ndarray:
        """Return whether each iteration's delta is within tolerance."""

    def _best_guess(self, sums: np.ndarray) -> np.ndarray:
        """Return the iterate weights that an unconverged graph resumes from."""
        return _one_hot(len(DELTA_EXPRS))


class MeanChangeRule(StoppingRule):
    """Run plain power iteration until the mean absolute change is below tolerance."""

    carries = True

    def __init__(self, model: PageRankSettings):
        super().__init__(model, [f"abs{delta}" for delta in DELTA_EXPRS], [])

    def _measured(
        self, deltas: list[np.ndarray], last_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _sum_sequentially(map(np.abs, deltas)), np.empty(0)

    def _is_settled(
        self, num_nodes: int, sums: np.ndarray, maxima: np.ndarray
    ) -> np.ndarray:
        return sums < num_nodes * self.model.loose_tolerance


class FixedPointRule(StoppingRule):
    """Iterate until every node's relative change is below tolerance.

    A graph resumes from the combination of its iterates that minimizes the next residual (reduced rank extrapolation;
    Eddy, 1979). This removes the slowest-decaying error components, such as rank cycling among users who only ever
    lose to each other, and roughly halves the number of iterations.
    """

    carries = False

    def __init__(self, model: PageRankSettings):
        magnitude = f"greatest({ITERATE_COLUMNS[-1]}, {1 - model.damping}D / nodes)"
        products = [
            f"{a} * {b} / {magnitude}"
            for a, b in combinations_with_replacement(DELTA_EXPRS, 2)
        ]
        super().__init__(
            model, products, [f"abs{delta} / {magnitude}" for delta in DELTA_EXPRS]
        )

    def _measured(
        self, deltas: list[np.ndarray], last_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        magnitude = np.maximum(last_ranks, (1 - self.model.damping) / len(last_ranks))
        products = (
            a * b / magnitude for a, b in combinations_with_replacement(deltas, 2)
        )
        return _sum_sequentially(products), np.array(
            [(np.abs(delta) / magnitude).max() for delta in deltas]
        )

    def _is_settled(
        self, num_nodes: int, sums: np.ndarray, maxima: np.ndarray
    ) -> np.ndarray:
        return maxima < self.model.tolerance

    def _best_guess(self, sums: np.ndarray) -> np.ndarray:
        gram = np.empty((len(DELTA_EXPRS), len(DELTA_EXPRS)))
        upper_idx = np.triu_indices(len(DELTA_EXPRS))
        gram[upper_idx] = gram.T[upper_idx] = sums
        if gram.diagonal().all():
            scales = gram.diagonal() ** -0.5
            mix = scales * np.linalg.solve(
                gram * np.outer(scales, scales) + RIDGE * np.eye(len(scales)), scales
            )
            mix /= mix.sum()
            # With a residual this small, the extrapolated ranks can be propagated and summed without overflow.
            if mix @ gram @ mix < (1 - self.model.damping) ** 2:
                return np.append(0.0, mix)
        return super()._best_guess(sums)


def _sum_sequentially(rows: Iterable[np.ndarray]) -> np.ndarray:
    """Sum each row sequentially to match Spark. ``np.sum`` uses pairwise summation, which rounds differently."""
    return np.array([np.cumsum(row)[-1] for row in rows])


def _one_hot(step: int) -> np.ndarray:
    return np.eye(len(ITERATE_COLUMNS))[step]

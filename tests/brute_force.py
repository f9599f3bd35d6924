"""Naive single-machine reference implementations of the iterative jobs. They share no code with the library."""

from __future__ import annotations

import math
from collections import Counter
from statistics import NormalDist

import numpy as np

PRIOR = (25.0, 25 / 3)
UNRATED = (8.3333, 2.7778)
BETA, TAU = 25 / 6, 25 / 300
DRAW_MARGIN = NormalDist().inv_cdf(0.6) * math.sqrt(2) * BETA


def _walk(edges: Counter) -> tuple[list[int], np.ndarray]:
    """Return a graph's nodes and dense transition matrix, given edge weights keyed by ``(src, tar)``."""
    nodes = sorted({node for edge in edges for node in edge})
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (src, tar), weight in edges.items():
        weights[index[src], index[tar]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    return nodes, (weights / weights.sum(axis=1, keepdims=True)).T


def pagerank(edges: Counter, damping: float = 0.85) -> dict[int, float]:
    """Compute the PageRank fixed point with a direct linear solve."""
    nodes, transition = _walk(edges)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition, teleport
            ).tolist(),
        )
    )


def loose_pagerank(
    edges: Counter, warm_start: dict[int, float], max_iterations: int = 200
) -> tuple[dict, dict, int]:
    """Run power iteration with a loose tolerance and return the initial ranks, final ranks and iteration count.

    The final ranks fall back to ``warm_start`` if the iteration does not converge.
    """
    nodes, transition = _walk(edges)
    ranks = np.array([warm_start.get(node, 1 / len(nodes)) for node in nodes])
    ranks /= ranks.sum()
    initial_ranks = dict(zip(nodes, ranks.tolist()))
    for iteration in range(1, max_iterations + 1):
        previous_ranks = ranks
        ranks = 0.15 / len(nodes) + 0.85 * (transition @ ranks)
        if np.abs(ranks - previous_ranks).sum() < len(nodes) * 1e-6:
            return initial_ranks, dict(zip(nodes, ranks.tolist())), iteration
    return initial_ranks, warm_start, max_iterations


def _truncated_moments(
    mean: float, variance: float, low: float, high: float
) -> tuple[float, float]:
    """Return the mean and variance of a normal distribution truncated to ``[low, high]``."""
    stddev = math.sqrt(variance)
    a = (low - mean) / stddev
    b = min((high - mean) / stddev, 1e3)
    if a + b < 0:
        reflected_mean, truncated_variance = _truncated_moments(
            -mean, variance, -high, -low
        )
        return -reflected_mean, truncated_variance
    pdf = NormalDist().pdf
    mass = (math.erfc(a / math.sqrt(2)) - math.erfc(b / math.sqrt(2))) / 2
    shift = (pdf(a) - pdf(b)) / mass
    return mean + stddev * shift, variance * (
        1 + (a * pdf(a) - b * pdf(b)) / mass - shift**2
    )


def rate_match(
    players: list[tuple[float, float]], ranks: list[int]
) -> list[tuple[float, float]]:
    """Rate one TrueSkill match by moment matching on the full covariance of skills and performance differences."""
    num_players = len(players)
    skill_covariance = np.diag([sigma**2 + TAU**2 for _, sigma in players])
    diff_matrix = (np.eye(num_players) - np.eye(num_players, k=1))[:-1]
    transform = np.vstack([np.eye(num_players), diff_matrix])
    mean = transform @ [mu for mu, _ in players]
    covariance = transform @ skill_covariance @ transform.T
    covariance[num_players:, num_players:] += BETA**2 * diff_matrix @ diff_matrix.T
    site_params = np.zeros((num_players - 1, 2))
    for _ in range(200):
        previous_mean = mean
        for i in range(num_players - 1):
            diff_index = num_players + i
            cavity = (
                np.array([1, mean[diff_index]]) / covariance[diff_index, diff_index]
                - site_params[i]
            )
            bounds = (
                (-DRAW_MARGIN, DRAW_MARGIN)
                if ranks[i] == ranks[i + 1]
                else (DRAW_MARGIN, math.inf)
            )
            new_mean, new_variance = _truncated_moments(
                cavity[1] / cavity[0], 1 / cavity[0], *bounds
            )
            site_params[i] = np.array([1, new_mean]) / new_variance - cavity
            gain = covariance[diff_index] / covariance[diff_index, diff_index]
            mean = mean + gain * (new_mean - mean[diff_index])
            covariance = covariance + np.outer(gain, gain) * (
                new_variance - covariance[diff_index, diff_index]
            )
        if np.abs(mean - previous_mean).max() < 1e-10 and len(set(ranks)) > 1:
            break
    return list(
        zip(
            mean[:num_players].tolist(),
            np.sqrt(covariance.diagonal()[:num_players]).tolist(),
        )
    )


def rating_history(
    contests: list[dict], last_week: int = 52
) -> dict[tuple[str, int, int], tuple[float, float]]:
    """Compute ratings keyed by ``(tag, user, week)`` from contests that each have a single ``tag`` and a ``week``."""
    ratings = {
        (contest["tag"], user): PRIOR
        for contest in contests
        for user in contest["rank_id"]
    }
    history = {}
    for contest in sorted(
        contests, key=lambda contest: (contest["creation_date"], contest["id"])
    ):
        tag, week, users, winner = (
            contest["tag"],
            contest["week"],
            contest["rank_id"],
            contest["accept_id"],
        )
        if not 0 <= week <= last_week:
            continue
        if winner in users:
            asker = ratings.get((tag, contest["asker_id"]), UNRATED)
            history[tag, winner, week] = ratings[tag, winner] = rate_match(
                [ratings[tag, winner], asker], [1, 2]
            )[0]
        if len(users) > 1:
            for user, rating in zip(
                users,
                rate_match([ratings[tag, user] for user in users], contest["rank"]),
            ):
                history[tag, user, week] = ratings[tag, user] = rating
    return history

"""Vectorized rating of matches between one-player teams, using expectation propagation on flat arrays.

Each array element is a *seat*: one entry in one match. Matches are concatenated, with seats ordered best first
within each match. ``match_sizes`` gives the number of seats per match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from greenhorn.operators.skill.gaussians import (
    GaussianChains,
    from_natural_params,
    take_beliefs,
    to_moments,
    get_chain_positions,
    compute_truncated_moments,
    add_variance,
)
from greenhorn.settings import SkillSettings

# A rating has converged once it changes by less than this in a sweep.
CONVERGENCE_TOLERANCE = 1e-8
# Consecutive matches are batched into windows of about this many seats.
WINDOW_SEATS = 2048


class RatingResult(NamedTuple):
    """Per-seat posterior skill (``beliefs``) and convergence flag (``settled``)."""

    beliefs: np.ndarray
    settled: np.ndarray


class _OutcomeFactors:
    """Factors that constrain the performance difference between adjacent seats, given their outcome."""

    def __init__(
        self, ranks: np.ndarray, match_sizes: np.ndarray, model: SkillSettings
    ):
        self.model = model
        self.ahead = get_chain_positions(match_sizes)
        self.behind = np.repeat(match_sizes, match_sizes) - 1 - self.ahead
        self.pairs = np.flatnonzero(self.behind)
        self.drawn = ranks[self.pairs] == ranks[self.pairs + 1]
        # Each match has a forward chain (best to worst) and, in the reversed second half, a backward chain.
        self._chains = GaussianChains(np.concatenate([self.ahead, self.behind[::-1]]))
        self._mirrored = 2 * len(ranks) - 2 - self.pairs
        self._gap_precision, self._gap_pull = np.zeros((2, 2 * len(ranks)))

    def sweep(self, skills: np.ndarray) -> np.ndarray:
        """Update every outcome factor from its cavity distribution and return the evidence on each seat's skill."""
        noise_variance = self.model.beta**2
        better = self.pairs
        worse = self.pairs + 1
        performances = add_variance(skills, noise_variance)
        forward, backward = self._messages(performances)
        cavity_a = take_beliefs(performances + forward, better)
        cavity_b = take_beliefs(performances + backward, worse)
        (mean_a, variance_a), (mean_b, variance_b) = to_moments(cavity_a), to_moments(
            cavity_b
        )

        diff_std = np.sqrt(variance_a + variance_b)
        z_score = (mean_a - mean_b) / diff_std
        margin = self.model.draw_margin / diff_std
        lower = np.where(self.drawn, np.abs(z_score) - margin, margin - z_score)
        mean_shift, variance_ratio = compute_truncated_moments(
            lower, np.where(self.drawn, 2 * margin, np.inf)
        )
        mean_shift = np.where(self.drawn & (z_score > 0), -mean_shift, mean_shift)
        precision = (1 / variance_ratio - 1) / diff_std**2
        eta = ((z_score + mean_shift) / variance_ratio - z_score) / diff_std
        self._gap_precision[better] = self._gap_precision[self._mirrored] = precision
        self._gap_pull[better], self._gap_pull[self._mirrored] = eta, -eta

        _assign_rows(
            forward,
            worse,
            add_variance(
                from_natural_params(precision, precision * mean_a - eta), variance_a
            ),
        )
        _assign_rows(
            backward,
            better,
            add_variance(
                from_natural_params(precision, precision * mean_b + eta), variance_b
            ),
        )
        return add_variance(forward + backward, noise_variance)

    def _messages(self, performances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward and backward messages to each performance in a single pass."""
        bidirectional = np.concatenate([performances, performances[::-1]])
        messages = self._chains.along(
            np.zeros_like(bidirectional),
            bidirectional,
            (self._gap_precision, self._gap_pull, 1.0),
        )
        return messages[: len(performances)], messages[len(performances) :][::-1]


def _assign_rows(beliefs: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    for column, value in zip(beliefs.T, values.T):
        column[rows] = value


def rate_matches(
    priors: np.ndarray, ranks: np.ndarray, match_sizes: np.ndarray, model: SkillSettings
) -> RatingResult:
    """Rate each match independently, given a prior for each seat."""
    seats = np.arange(len(ranks))
    return rate_sequentially(
        priors.copy(), seats, seats >= 0, ranks, match_sizes, model
    )


def rate_sequentially(
    skills: np.ndarray,
    players: np.ndarray,
    update_mask: np.ndarray,
    ranks: np.ndarray,
    match_sizes: np.ndarray,
    model: SkillSettings,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> RatingResult:
    """Rate matches in order, using earlier posteriors as priors, and update ``skills`` in place.

    ``players`` maps each seat to its row of ``skills``. Only seats in ``update_mask`` update a player's skill, and
    there must be at most one per player and match. Sweeps stop once all ratings change by less than ``tolerance``.
    """
    ends = np.cumsum(match_sizes)
    result = RatingResult(np.empty((len(ranks), 2)), np.empty(len(ranks), bool))
    boundaries = np.flatnonzero(np.diff(ends // WINDOW_SEATS)) + 1
    for window, seats in zip(
        np.split(match_sizes, boundaries),
        np.split(np.arange(len(ranks)), ends[boundaries - 1]),
    ):
        factors = _OutcomeFactors(ranks[seats], window, model)
        window_result = _rate_window(
            skills, players[seats], update_mask[seats], factors, tolerance
        )
        result.beliefs[seats], result.settled[seats] = window_result
    return result


def _rate_window(
    skills: np.ndarray,
    players: np.ndarray,
    update_mask: np.ndarray,
    factors: _OutcomeFactors,
    tolerance: float,
) -> RatingResult:
    """Rate a window of matches by fixed-point iteration, propagating each sweep's evidence to refine the priors.

    The first match's priors are exact from the start, and each later match's depend only on earlier matches. The
    estimates therefore converge to the sequential ratings without looping over individual matches.
    """
    model = factors.model
    match_ids = np.cumsum(factors.ahead == 0)
    player_order = np.lexsort((update_mask, match_ids, players))
    unique_players, seat_counts = np.unique(players, return_counts=True)
    player_chains = GaussianChains(get_chain_positions(seat_counts))
    sorted_mask = update_mask[player_order]
    posteriors = np.asfortranarray(skills[players])
    priors = add_variance(posteriors, model.tau**2)
    drift = model.tau**2 * sorted_mask
    initial_priors = take_beliefs(priors, player_order)
    for _ in range(model.max_sweeps):
        evidence = factors.sweep(priors)
        masked_evidence = take_beliefs(evidence, player_order) * sorted_mask[:, None]
        _assign_rows(
            priors,
            player_order,
            player_chains.along(initial_priors, masked_evidence, (1.0, 0.0, drift)),
        )
        previous = posteriors
        posteriors = priors + evidence
        converged = (
            np.abs(np.subtract(to_moments(posteriors), to_moments(previous)))
            < tolerance
        ).all(axis=0)
        if converged.all():
            break
    last_idx = player_order[np.cumsum(seat_counts) - 1]
    skills[unique_players] = np.where(
        update_mask[last_idx, None],
        posteriors[last_idx],
        add_variance(priors[last_idx], -(model.tau**2)),
    )
    return RatingResult(posteriors, converged)

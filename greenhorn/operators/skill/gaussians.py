"""Vectorized Gaussian beliefs: truncation, and message passing along many chains at once.

A belief is a row of natural parameters: the precision and the precision-adjusted mean ``eta`` (precision times mean,
also called *pull* in this package). Evidence is incorporated by addition.
Beliefs are stored in column-major order, since NumPy is slow on many two-element rows.
"""

from __future__ import annotations

import numpy as np

from greenhorn.functions.numeric import SQRT_2PI, TAIL_DENOMINATOR, TAIL_NUMERATOR

# Beyond TAIL standard deviations, a continued fraction of DEPTH terms is accurate to machine precision.
# Beyond FAR_TAIL, the density is close to underflow.
TAIL, DEPTH, FAR_TAIL = 4.0, 40, 35.0


def from_natural_params(precision: np.ndarray, eta: np.ndarray) -> np.ndarray:
    """Build beliefs from precisions and precision-adjusted means."""
    return np.array([precision, eta]).T


def take_beliefs(beliefs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select beliefs by row index."""
    return beliefs.T.take(rows, axis=1).T


def from_moments(mu: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """Build beliefs from means and variances."""
    return from_natural_params(1 / variance, mu / variance)


def to_moments(beliefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and variances of ``beliefs``."""
    return beliefs[:, 1] / beliefs[:, 0], 1 / beliefs[:, 0]


def add_variance(beliefs: np.ndarray, variance: np.ndarray | float) -> np.ndarray:
    """Return the beliefs after adding zero-mean Gaussian noise with the given variance."""
    return beliefs / (1 + variance * beliefs[:, 0])[:, None]


def get_chain_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its chain, for concatenated chains of the given ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class GaussianChains:
    """Message passing over concatenated chains, given the ``positions`` of their elements.

    The transition from one element to the next is a linear map of ``(precision, eta, 1)`` up to scale. Transitions are
    composed over the spans of a Fenwick tree, and each element is then computed from one span. This prefix scan takes
    less than one matrix product per element regardless of chain length, and the number of array operations is
    logarithmic in the length of the longest chain.
    """

    def __init__(self, positions: np.ndarray):
        self._levels = []
        ends = np.flatnonzero(positions)
        span = 1
        while len(ends):
            has_span_bit = positions[ends] & span > 0
            self._levels.append((span, ends[has_span_bit], ends := ends[~has_span_bit]))
            span *= 2

    def along(
        self,
        first: np.ndarray,
        evidence: np.ndarray,
        links: tuple[np.ndarray | float, ...],
    ) -> np.ndarray:
        """Return the incoming belief at each element, starting each chain from ``first``.

        Each element adds its ``evidence``. The next element equals it minus a Gaussian whose natural parameters are
        the first two items of ``links`` divided by the third.
        """
        (precision, eta, scale), (obs_precision, obs_eta) = links, evidence.T
        coeffs = (
            precision,
            precision * obs_precision,
            scale,
            -eta,
            precision,
            precision * obs_eta - eta * obs_precision,
        )
        transitions = _normalize(coeffs, scale * obs_precision + precision)
        for span, _, ends in self._levels[:-1]:
            transitions[:, ends - 1] = _joined(
                transitions.take(ends - 1 - span, axis=1),
                transitions.take(ends - 1, axis=1),
            )
        precisions, etas = messages = first.T.copy()
        for span, ends, _ in reversed(self._levels):
            (a, b, c, e, f, g), precision = (
                transitions.take(ends - 1, axis=1),
                precisions[ends - span],
            )
            scale = c * precision + 1
            precisions[ends] = (a * precision + b) / scale
            etas[ends] = (e * precision + f * etas[ends - span] + g) / scale
        return messages.T


def _joined(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Compose transition matrices ``[[a, 0, b], [e, f, g], [c, 0, 1]]``, stored as one row per coefficient."""
    (a0, b0, c0, e0, f0, g0), (a, b, c, e, f, g) = earlier, later
    coeffs = (
        a * a0 + b * c0,
        a * b0 + b,
        c * a0 + c0,
        e * a0 + f * e0 + g * c0,
        f * f0,
        e * b0 + f * g0 + g,
    )
    return _normalize(coeffs, c * b0 + 1)


def _normalize(coeffs: tuple[np.ndarray | float, ...], scale: np.ndarray) -> np.ndarray:
    normalized = np.empty((len(coeffs), len(scale)))
    for row, coeff in zip(normalized, coeffs):
        np.divide(coeff, scale, out=row)
    return normalized


def compute_truncated_moments(
    lower: np.ndarray, width: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and variance of a standard normal truncated to ``[lower, lower + width]``.

    ``width`` may be infinite. The midpoint of a finite interval must be non-negative. Both results remain
    numerically accurate far into the tail.
    """
    bounded = np.flatnonzero(np.isfinite(width))
    bounded_lower = lower[bounded]
    bounded_width = width[bounded]
    (ratio, upper_ratio), (excess, upper_excess), (variance, upper_variance) = (
        np.split(values, [len(lower)])
        for values in _compute_tail_moments(
            np.concatenate([lower, bounded_lower + bounded_width])
        )
    )
    tail_fraction = (
        np.exp(-bounded_width * (bounded_lower + bounded_width / 2))
        * upper_ratio
        / ratio[bounded]
    )
    mean_diff = (upper_excess + bounded_width - excess[bounded]) / (1 - tail_fraction)
    variance[bounded] = (variance[bounded] - tail_fraction * upper_variance) / (
        1 - tail_fraction
    ) - tail_fraction * mean_diff**2
    excess[bounded] -= tail_fraction * mean_diff
    return lower + excess, variance


def _compute_tail_moments(
    lower: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Mills ratio, mean excess and variance of the standard normal tail above ``lower``."""
    distance = np.minimum(np.abs(lower), FAR_TAIL)
    ratio = (
        SQRT_2PI
        * np.polyval(TAIL_NUMERATOR, distance)
        / np.polyval(TAIL_DENOMINATOR, distance)
    )
    ratio = np.where(lower < 0, SQRT_2PI * np.exp(distance**2 / 2) - ratio, ratio)
    excess = 1 / ratio - lower
    variance = 1 - excess / ratio
    if len(tail_idx := np.flatnonzero(lower > TAIL)):
        remainder, tail_lower = 0, lower[tail_idx]
        for depth in range(DEPTH, 1, -1):
            remainder = depth / (tail_lower + remainder)
        excess[tail_idx] = 1 / (tail_lower + remainder)
        ratio[tail_idx], variance[tail_idx] = 1 / (
            tail_lower + excess[tail_idx]
        ), excess[tail_idx] * (remainder - excess[tail_idx])
    return ratio, excess, variance

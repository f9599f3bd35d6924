"""Fixed-point BM25 scoring. Integer scores do not depend on summation order, so ties are exact."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (``k1``, in tenths) and length normalization (``b``, in percent)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie in 0 to 100 percent"
            )


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 scorer for a corpus. ``documents`` counts those with at least one term; ``terms`` is their total length."""

    model: Bm25
    documents: int
    terms: int

    def weight(self, doc_freq: int) -> int:
        """Return the inverse document frequency (IDF), in thousandths, of a term found in ``doc_freq`` documents."""
        return math.floor(
            1000 * math.log((2 * self.documents + 2) / (2 * doc_freq + 1))
        )

    def norms(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization factor for each document, in percent."""
        b = self.model.b_percent
        return (
            100
            - b
            + (doc_lengths.astype(object) * (b * self.documents) // self.terms).astype(
                np.int64
            )
        )

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies: the fraction of a term's weight added to the score, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.model.k1_tenths * norms)
        )

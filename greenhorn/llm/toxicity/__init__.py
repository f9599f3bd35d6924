"""Toxicity scoring using weak supervision."""

from greenhorn.llm.toxicity.scoring import score_toxicity

__all__ = ["score_toxicity"]

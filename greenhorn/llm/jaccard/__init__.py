"""Exact Jaccard similarity self-join over the word shingles of documents."""

from greenhorn.llm.jaccard.join import near_duplicate_groups, similar_pairs
from greenhorn.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "near_duplicate_groups", "similar_pairs"]

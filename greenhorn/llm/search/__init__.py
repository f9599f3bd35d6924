"""Ranked lexical search: exact top-k document retrieval by BM25 score."""

from greenhorn.llm.search.jobs import search_documents
from greenhorn.llm.search.scoring import Bm25

__all__ = ["Bm25", "search_documents"]

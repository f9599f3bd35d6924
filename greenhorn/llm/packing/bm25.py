"""A BM25 inverted index over the documents of one shard, using token ids as terms."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from greenhorn.llm.batches import (
    count_pairs,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
)
from greenhorn.llm.packing.blocks import SeedQueries

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75
# Scores are quantized to integer multiples of this unit, so sums do not depend on the order of addition.
SCORE_UNIT = 2.0**-10
POSTINGS_BATCH_SIZE = 1 << 16
# Storage dtypes of the index arrays. A shard has fewer than 2^16 documents.
INDEX_DTYPES = {"starts": "<i4", "documents": "<u2", "impacts": "<u2"}


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics, which keep term weights consistent across shards."""

    documents: int
    tokens: int
    documents_with: np.ndarray

    def rarities(self) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term."""
        return np.log1p(
            (self.documents - self.documents_with + 0.5) / (self.documents_with + 0.5)
        )

    def weights(
        self, terms: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the BM25 weight of each term, given its term frequency and document length."""
        length_norm = K1 * (1 - B + B * doc_lengths * (self.documents / self.tokens))
        return (
            self.rarities()[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        )


class ShardIndex(NamedTuple):
    """An inverted index. Each term's posting list begins at ``starts[term]`` in ``documents`` and ``impacts``."""

    starts: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(
        cls, token_ids: np.ndarray, offsets: np.ndarray, corpus: CorpusStatistics
    ) -> ShardIndex:
        """Build the index from documents given as a flat array of ``token_ids`` with ``offsets``."""
        terms, documents, term_freqs = count_pairs(
            token_ids, offsets_to_row_indices(offsets)
        )
        impacts = np.rint(
            corpus.weights(terms, term_freqs, np.diff(offsets)[documents]) / SCORE_UNIT
        )
        return cls(
            lengths_to_offsets(
                np.bincount(terms, minlength=len(corpus.documents_with))
            ),
            documents,
            impacts,
        )

    @classmethod
    def from_columns(cls, row: Mapping[str, pa.Scalar]) -> ShardIndex:
        """Deserialize the output of :meth:`as_columns` without copying."""
        return cls(
            *(
                np.frombuffer(row[name].as_buffer(), dtype)
                for name, dtype in INDEX_DTYPES.items()
            )
        )

    def as_columns(self) -> dict[str, bytes]:
        """Serialize the index as the binary column values of one row."""
        return {
            name: values.astype(dtype).tobytes()
            for (name, dtype), values in zip(INDEX_DTYPES.items(), self)
        }

    def among(self, doc_mask: np.ndarray) -> ShardIndex:
        """Filter the index to the documents selected by ``doc_mask`` and renumber them."""
        postings = np.flatnonzero(doc_mask[self.documents])
        new_doc_indices = np.cumsum(doc_mask, dtype=np.int32) - 1
        return ShardIndex(
            np.searchsorted(postings, self.starts),
            new_doc_indices[self.documents[postings]],
            self.impacts[postings],
        )

    def terms_by_document(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward index as a flat array of terms and per-document offsets."""
        documents, terms, _ = count_pairs(
            self.documents, offsets_to_row_indices(self.starts)
        )
        return terms.astype(np.int32), lengths_to_offsets(np.bincount(documents))

    def scores(self, queries: SeedQueries) -> Iterator[np.ndarray]:
        """Yield a seed-by-document score matrix for each query block.

        Long posting lists shared by many seeds are summed with a matrix product. The rest are traversed per seed.
        """
        num_docs = int(self.documents.max()) + 1
        terms = queries.matrix_terms
        impact_matrix = np.zeros((len(terms), num_docs), INDEX_DTYPES["impacts"])
        for row, start, end in zip(
            impact_matrix, self.starts[terms].tolist(), self.starts[terms + 1].tolist()
        ):
            row[self.documents[start:end]] = self.impacts[start:end]

        for block in queries.blocks:
            scores = block.asks.astype(np.float32) @ impact_matrix[block.lists].astype(
                np.float32
            )
            for flat_indices, impacts in self._walk(
                block.terms, block.askers * num_docs
            ):
                np.add.at(scores.reshape(-1), flat_indices, impacts)
            yield scores

    def _walk(
        self, terms: np.ndarray, row_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the posting lists of ``terms`` in batches, yielding flat score matrix indices and their impacts."""
        starts = self.starts[terms]
        lengths = self.starts[terms + 1] - starts
        offsets = lengths_to_offsets(lengths)
        for batch_start, batch_end in pairwise(
            [*run_starts(offsets[1:] // POSTINGS_BATCH_SIZE).tolist(), len(terms)]
        ):
            batch = slice(batch_start, batch_end)
            postings = np.repeat(
                starts[batch] - offsets[batch], lengths[batch]
            ) + np.arange(offsets[batch_start], offsets[batch_end])
            flat_indices = np.repeat(
                row_starts[batch], lengths[batch]
            ) + self.documents.take(postings)
            yield flat_indices, self.impacts.take(postings).astype(np.float32)


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top ``k`` scores, highest first. Ties go to the lower index."""
    shift = scores.shape[1].bit_length()
    keys = np.arange(scores.shape[1]) - (scores.astype(np.int64) << shift)
    keys.partition(k - 1)
    top_keys = np.sort(keys[:, :k])
    return top_keys & ((1 << shift) - 1), -(top_keys >> shift)

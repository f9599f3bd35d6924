"""Mine lexicons from labelled documents so the voters cover the languages and slang of a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size

from greenhorn.llm.batches import (
    slice_batches,
    count_pairs,
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from greenhorn.llm.toxicity.voters import (
    PROMINENT_SHARE,
    find_terms,
    term_forms,
    extract_words,
)

# Minimum gain to select a term: the toxic documents it covers minus its false positives.
MIN_GAIN = 3
# A term is high-precision if at least this fraction of the documents containing it are toxic.
HIGH_PRECISION_THRESHOLD = 0.9


class MinedTerms(NamedTuple):
    """High-precision terms (``sure``), terms that are toxic only when prominent (``ambiguous``), and all candidates."""

    sure: list[str]
    ambiguous: list[str]
    candidates: list[str]


def mine_terms(labelled_df: DataFrame) -> MinedTerms:
    """Select terms that predict toxicity from a bounded, materialized sample with ``text`` and ``toxic`` columns.

    Texts are deduplicated and count as toxic if any duplicate is. Every term that could reach ``MIN_GAIN`` is
    evaluated. Terms are selected greedily by their coverage of toxic texts not yet covered, which excludes the
    benign words of a toxic text that has many near-duplicates.
    """
    labelled_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    candidates = _select_candidate_terms(labelled_df)
    if not candidates:
        return MinedTerms([], [], [])
    mentions = (
        _find_mentions(labelled_df, candidates)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    is_toxic = mentions["toxic"].to_numpy(zero_copy_only=False)
    term_ids, offsets = flatten_lists(mentions["mentioned"])
    doc_counts = np.bincount(term_ids, minlength=len(candidates))
    is_high_precision = (
        np.bincount(
            term_ids, is_toxic[offsets_to_row_indices(offsets)], len(candidates)
        )
        >= HIGH_PRECISION_THRESHOLD * doc_counts
    )

    term_ids, offsets = flatten_lists(mentions["prominent"])
    rows = offsets_to_row_indices(offsets)
    doc_weights = np.where(is_toxic, 1.0, -1.0)
    mined = MinedTerms([], [], candidates)
    while (
        gains := np.bincount(term_ids, doc_weights[rows], len(candidates))
    ).max() >= MIN_GAIN:
        best_id = int(gains.argmax())
        (mined.sure if is_high_precision[best_id] else mined.ambiguous).append(
            candidates[best_id]
        )
        covered_rows = rows[term_ids == best_id]
        doc_weights[covered_rows[is_toxic[covered_rows]]] = 0
    return mined


def _select_candidate_terms(labelled_df: DataFrame) -> list[str]:
    """Return terms with a gain of at least ``MIN_GAIN``, sorted by descending gain. Longer terms win ties."""

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = extract_words(batch["text"])
            min_counts = PROMINENT_SHARE * np.bincount(words.rows, minlength=len(batch))
            doc_weights = np.where(
                batch["toxic"].to_numpy(zero_copy_only=False), 1.0, -1.0
            )
            for form in term_forms(words.distinct):
                encoded = form.dictionary_encode(null_encoding="encode")
                rows, term_ids, counts = count_pairs(
                    words.rows, encoded.indices.to_numpy()[words.codes]
                )
                gains = np.bincount(
                    term_ids,
                    doc_weights[rows] * (counts >= min_counts[rows]),
                    len(encoded.dictionary),
                )
                yield pa.record_batch(
                    {"term": encoded.dictionary, "gain": gains.astype(np.int64)}
                ).filter(gains != 0)

    gains_df = (
        labelled_df.mapInArrow(compute_gains, "term string, gain long")
        .groupBy("term")
        .agg(F.sum("gain").alias("gain"))
    )
    candidates_df = gains_df.filter((col("gain") >= MIN_GAIN) & col("term").isNotNull())
    table = candidates_df.withColumn("length", length("term")).toArrow()
    return table.sort_by(
        [("gain", "descending"), ("length", "descending"), ("term", "ascending")]
    )["term"].to_pylist()


def _find_mentions(labelled_df: DataFrame, candidates: list[str]) -> DataFrame:
    """Return the indices of the ``mentioned`` and ``prominent`` candidates for each document with a match."""

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_array = pa.array(candidates)
        for batch in slice_batches(batches):
            words = extract_words(batch["text"])
            positions, term_ids = find_terms(words, candidate_array)
            rows, term_ids, counts = count_pairs(words.rows[positions], term_ids)
            min_counts = PROMINENT_SHARE * np.bincount(words.rows, minlength=len(batch))
            list_columns = {
                name: unflatten_lists(
                    term_ids[mask],
                    lengths_to_offsets(np.bincount(rows[mask], minlength=len(batch))),
                )
                for name, mask in (
                    ("mentioned", counts > 0),
                    ("prominent", counts >= min_counts[rows]),
                )
            }
            yield pa.record_batch({"toxic": batch["toxic"], **list_columns})

    mentions_df = labelled_df.mapInArrow(
        match_candidates, "toxic boolean, mentioned array<long>, prominent array<long>"
    )
    return mentions_df.filter(size("mentioned") > 0)

"""BM25 search as a Spark job. Queries are broadcast in blocks to avoid shuffling the corpus.

For each block, one pass over the texts materializes the postings for the block's terms, and Spark aggregates the corpus
statistics. Each task then indexes and searches its documents one shard at a time. Only each task's top hits are
shuffled, so a term that appears in every document does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    row_number,
)

from greenhorn.llm.batches import (
    PUNCTUATION,
    slice_batches,
    count_pairs,
    unflatten_lists,
    flatten_lists,
    rebatch_by_size,
    offsets_to_row_indices,
    split_words,
)
from greenhorn.llm.documents import repartition_if_small, select_texts
from greenhorn.llm.search.intervals import PostingIndex
from greenhorn.llm.search.scoring import Bm25, BM25Scorer
from greenhorn.llm.workers import share
from greenhorn.operators.ordering import with_prefix_sum
from greenhorn.sources.scratch import Scratch

# Minimum size counted per query when sizing blocks (in bytes) and per document when sizing shards (in postings).
MIN_QUERY_BYTES, MIN_DOCUMENT_POSTINGS = 64, 16
HIT_DDL = "query long, item_id long, doc_id long, score long"


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    scratch: Scratch,
    *,
    top: int = 20,
    model: Bm25 = Bm25(),
    block_bytes: int = 4 << 20,
    shard_postings: int = 1 << 19,
) -> DataFrame:
    """Return each item's ``top`` documents with a positive score, as ``item_id``, ``rank``, ``doc_id``, ``score``.

    The full ``text`` is tokenized into runs of ASCII letters, digits and non-ASCII characters, with only A-Z
    lowercased. Query terms are weighted by their frequency in the item. Ties sort by ``doc_id`` ascending, nulls last.

    A null or empty text has no terms and never matches, and an empty table returns no rows. Duplicate documents are
    counted and ranked separately, and each duplicate item gets its own ranking. Runtime is linear in the length of a
    text, which must fit in a single row.

    Items are broadcast in blocks of ``block_bytes`` plus at most one text, and each block requires one corpus scan.
    ``shard_postings`` limits the size of a task's in-memory index. Neither setting affects the result.
    """
    if min(top, block_bytes, shard_postings) < 1:
        raise ValueError("top, block_bytes and shard_postings must be positive")
    texts = repartition_if_small(select_texts(docs))
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )

    def rank_hits(hits: DataFrame) -> DataFrame:
        return hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
            col("rank") <= top
        )

    def search(block: _QueryBlock) -> DataFrame:
        with Scratch(docs.sparkSession) as block_scratch:
            postings = block_scratch.keep(
                _postings(texts, block.vocabulary), "postings"
            )
            return scratch.keep(
                rank_hits(_search_block(postings, block, model, top, shard_postings)),
                "ranked_hits",
            )

    with Scratch(docs.sparkSession) as query_scratch:
        results = [
            search(block)
            for block in _iter_query_blocks(items, block_bytes, query_scratch)
        ]
    return (
        reduce(DataFrame.union, results)
        if results
        else rank_hits(docs.sparkSession.createDataFrame([], HIT_DDL))
    )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of tokenized queries. Query ``i`` has ``terms[offsets[i]:offsets[i + 1]]``, indexing ``vocabulary``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> _QueryBlock:
        words = split_words(items["text"].combine_chunks(), PUNCTUATION)
        query_indices, terms, term_freqs = count_pairs(words.rows, words.codes)
        offsets = np.searchsorted(query_indices, np.arange(len(items) + 1))
        return cls(
            items["item_id"].combine_chunks(),
            words.distinct,
            terms,
            term_freqs,
            offsets,
        )


def _iter_query_blocks(
    items: DataFrame, block_bytes: int, scratch: Scratch
) -> Iterator[_QueryBlock]:
    size = greatest(octet_length("text"), lit(MIN_QUERY_BYTES)).alias("size")
    queries = items.select(
        col("item_id").cast("long"), col("text").cast("string"), size
    ).filter(col("text") != "")
    offset_df = with_prefix_sum(
        queries.withColumn("all", lit(0)), ["all"], ["item_id", "text"], "size", scratch
    )
    blocks = scratch.keep(
        offset_df.selectExpr(f"before div {block_bytes} AS block", "item_id", "text"),
        "query_blocks",
    )
    for (block_id,) in blocks.select("block").distinct().collect():
        yield _QueryBlock.of(blocks.filter(col("block") == block_id).toArrow())


def _postings(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length`` in terms, and the ``vocabulary`` terms it contains with their ``counts``."""
    vocabulary_bc = share(texts.sparkSession, vocabulary)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], PUNCTUATION)
            term_ids = (
                pc.index_in(words.distinct, vocabulary_bc.value)
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            doc_indices, terms, counts = count_pairs(
                words.rows[term_ids >= 0], term_ids[term_ids >= 0]
            )
            offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
            list_columns = (
                unflatten_lists(values.astype(np.int32), offsets)
                for values in (terms, counts)
            )
            lengths = np.bincount(words.rows, minlength=len(batch))
            yield pa.record_batch(
                [batch["doc_id"], lengths, *list_columns],
                ["doc_id", "length", "terms", "counts"],
            )

    return texts.mapInArrow(
        build_postings, "doc_id long, length long, terms array<int>, counts array<int>"
    )


def _search_block(
    postings: DataFrame, block: _QueryBlock, model: Bm25, top: int, shard_postings: int
) -> DataFrame:
    """Return candidate hits with schema ``HIT_DDL``, a superset of each query's ``top`` results."""
    num_docs, total_terms = postings.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    scorer = BM25Scorer(model, num_docs, total_terms or 0)
    doc_freqs = dict(
        postings.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    idfs = np.array(
        [
            scorer.weight(doc_freqs[term]) if term in doc_freqs else 0
            for term in block.terms
        ],
        np.int64,
    )
    queries_bc = share(postings.sparkSession, (block, idfs * block.repeats))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_shards(
            rebatch_by_size(batches, "size", shard_postings),
            *queries_bc.value,
            scorer,
            top,
        )

    sized_df = postings.withColumn(
        "size", greatest(F.size("terms"), lit(MIN_DOCUMENT_POSTINGS))
    )
    return sized_df.filter(F.size("terms") > 0).mapInArrow(search_partition, HIT_DDL)


def _search_shards(
    shards: Iterable[pa.Table],
    block: _QueryBlock,
    weights: np.ndarray,
    scorer: BM25Scorer,
    top: int,
) -> Iterator[pa.RecordBatch]:
    """Search a task's shards in order, using each query's top scores from earlier shards to prune later ones."""
    top_scores = np.ones((len(block.item_ids), top), np.int64)
    for shard in shards:
        shard = shard.sort_by("doc_id")
        (terms, offsets), (counts, _) = (
            flatten_lists(shard[name].combine_chunks()) for name in ("terms", "counts")
        )
        doc_indices = offsets_to_row_indices(offsets)
        impacts = scorer.impacts(
            counts, scorer.norms(shard["length"].to_numpy())[doc_indices]
        )
        index = PostingIndex(terms, doc_indices, impacts, len(shard))
        shard_hits = [np.empty((3, 0), np.int64)]
        for query, (start, end) in enumerate(pairwise(block.offsets)):
            if len(term_indices := start + np.flatnonzero(weights[start:end])):
                hits = index.best(
                    block.terms[term_indices],
                    weights[term_indices],
                    top,
                    least=top_scores[query, 0],
                )
                top_scores[query] = np.sort(np.append(top_scores[query], hits.scores))[
                    -top:
                ]
                shard_hits.append(np.array([np.full(len(hits.scores), query), *hits]))
        queries, hit_rows, scores = np.hstack(shard_hits)
        columns = [
            queries,
            block.item_ids.take(queries),
            shard["doc_id"].combine_chunks().take(hit_rows),
            scores,
        ]
        yield pa.record_batch(columns, ["query", "item_id", "doc_id", "score"])

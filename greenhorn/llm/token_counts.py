"""Exact token counts, with very large documents distributed across tasks as overlapping chunks.

A tokenizer splits text into words from left to right and only merges within a word. Once two scans start a word at the
same character, they produce the same tokens until one of them nears the end of its input. Adjacent chunks are therefore
spliced at a word boundary that both found and that is far enough from both chunk edges.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    explode,
    first,
    lead,
    lit,
    map_keys,
    octet_length,
    sequence,
    sha2,
    try_element_at,
    unhex,
    when,
)
from tokenizers import Encoding

from greenhorn.llm.batches import slice_batches
from greenhorn.llm.documents import repartition_if_small, select_texts
from greenhorn.llm.joins import broadcast_if_few
from greenhorn.llm.tokenizer import TextTokenizer
from greenhorn.llm.workers import share
from greenhorn.operators.partitioning import repartition_evenly
from greenhorn.sources.scratch import Scratch

# Maximum number of characters the pre-tokenizer patterns look past the end of a word, excluding added tokens.
LOOKAHEAD = 4
OVERLAP_GROWTH_FACTOR = 8
DOCUMENT_KEYS = ["doc_id", "digest", "n_bytes"]
CHUNK_DDL = "doc_id long, digest binary, n_bytes long, start long, is_last boolean"


def count_tokens(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    scratch: Scratch,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count the tokens in each full ``text``. Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks``.

    If an overlap has no common word boundary (e.g. inside a very long word), the document is retried with wider
    overlaps, in the worst case until it fits in one chunk. Every input row produces one output row, including
    duplicates and rows with a null ``doc_id``. A null or empty text has no tokens, and an empty table returns no rows.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive, and at most half a chunk")
    tokenizer_bc = share(docs.sparkSession, tokenizer)
    texts = select_texts(docs).withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = col("n_bytes") > chunk_chars
    count_dfs = [
        _count_single_chunks(repartition_if_small(texts).filter(~is_long), tokenizer_bc)
    ]

    pending = long_texts = texts.filter(is_long).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    while True:
        chunks = repartition_evenly(
            _split_into_chunks(pending, chunk_chars, overlap_chars),
            ["doc_id", "digest", "start"],
        )
        merged_counts = scratch.keep(
            _merge_chunk_counts(_encode(chunks, tokenizer_bc, overlap_chars)),
            "token_counts",
        )
        count_dfs.append(
            merged_counts.filter(col("n_tokens").isNotNull()).drop("digest")
        )
        unaligned_digests = merged_counts.filter(col("n_tokens").isNull()).select(
            "digest"
        )
        if unaligned_digests.isEmpty():
            return reduce(DataFrame.unionByName, count_dfs)
        pending = long_texts.join(broadcast_if_few(unaligned_digests), "digest", "semi")
        overlap_chars *= OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap_chars)


def _count_single_chunks(
    texts: DataFrame, tokenizer: Broadcast[TextTokenizer]
) -> DataFrame:
    """Count tokens in texts that fit in one chunk. These are not spliced, so they need no offsets or shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "n_tokens", tokenizer.value.count(batch["text"])
            )

    counts_df = texts.mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("n_chunks", lit(1).cast("long"))


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return one row per chunk. Avoids Spark's ``substring``, which would rescan the text for every chunk."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = [
                (
                    row,
                    start,
                    start + chunk_chars >= len(text),
                    text[start : start + chunk_chars],
                )
                for row, text in enumerate(batch["text"].to_pylist())
                for start in range(
                    0, max(len(text) - overlap_chars, 1), chunk_chars - overlap_chars
                )
            ]
            rows, *chunk_columns = map(pa.array, zip(*chunks))
            key_columns = batch.select(DOCUMENT_KEYS).take(rows).columns
            yield pa.record_batch(
                [*key_columns, *chunk_columns],
                [*DOCUMENT_KEYS, "start", "is_last", "text"],
            )

    return texts.mapInArrow(split_batches, f"{CHUNK_DDL}, text string")


def _encode(
    chunks: DataFrame, tokenizer: Broadcast[TextTokenizer], overlap_chars: int
) -> DataFrame:
    """Count each chunk's tokens, and those before each stable word boundary in its ``head`` and ``tail`` overlaps."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hf_tokenizer = tokenizer.value.library
        added_tokens = hf_tokenizer.get_added_tokens_decoder().values()
        margin = LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        boundary_map_type = pa.map_(pa.int64(), pa.int64())
        for batch in slice_batches(batches):
            token_counts, heads, tails = [], [], []
            for start, text in zip(
                batch["start"].to_pylist(), batch["text"].to_pylist()
            ):
                encoding = hf_tokenizer.encode(text, add_special_tokens=False)
                token_counts.append(len(encoding))
                heads.append(
                    _word_starts(encoding, start, margin, overlap_chars - margin)
                )
                tails.append(
                    _word_starts(
                        encoding,
                        start,
                        len(text) - overlap_chars + margin,
                        len(text) - margin,
                    )
                )
            result = batch.drop_columns("text").append_column(
                "tokens", pa.array(token_counts, pa.int64())
            )
            result = result.append_column("head", pa.array(heads, boundary_map_type))
            yield result.append_column("tail", pa.array(tails, boundary_map_type))

    return chunks.mapInArrow(
        encode_batches,
        f"{CHUNK_DDL}, tokens long, head map<long, long>, tail map<long, long>",
    )


def _word_starts(
    encoding: Encoding, chunk_start: int, low: int, high: int
) -> list[tuple[int, int]]:
    """Return (document offset, first token index) for each word starting in chunk characters ``[low, high)``."""
    span = encoding.token_to_chars
    word_id = encoding.token_to_word
    tokens = range(1, len(encoding))
    tokens_in_range = tokens[
        bisect_left(tokens, (low,), key=span) : bisect_left(tokens, (high,), key=span)
    ]
    return [
        (chunk_start + span(token)[0], token)
        for token in tokens_in_range
        if word_id(token) != word_id(token - 1)
        and span(token - 1)[0] < span(token - 1)[1] <= span(token)[0]
    ]


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Sum chunk token counts between splice points. ``n_tokens`` is null if adjacent chunks share no boundary."""
    dedup_aggs = [
        first(name).alias(name) for name in ("is_last", "tokens", "head", "tail")
    ]
    chunks = encoded_df.groupBy(*DOCUMENT_KEYS, "start").agg(
        count("*").alias("copies"), *dedup_aggs
    )
    chunks = chunks.withColumn(
        "next_head",
        lead("head").over(Window.partitionBy(*DOCUMENT_KEYS).orderBy("start")),
    )
    splice_point = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", splice_point) - try_element_at(
        "next_head", splice_point
    )
    partial_counts = chunks.withColumn(
        "share", when(col("is_last"), col("tokens")).otherwise(net_tokens)
    )
    totals = partial_counts.groupBy(*DOCUMENT_KEYS, "copies").agg(
        when(count("share") == count("*"), F.sum("share")).alias("n_tokens"),
        count("*").alias("n_chunks"),
    )
    return totals.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )

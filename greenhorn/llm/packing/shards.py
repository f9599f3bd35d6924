"""Sequence packing as a Spark job: tokenise once, compute corpus term statistics, and query all shards for each seed.

Each seed scans the posting lists of all its terms in every shard, so the cost is quadratic in the corpus size. Sharding
depends only on the data, so the sequences are the same on any cluster unless the input has duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from greenhorn.llm.batches import (
    slice_batches,
    count_pairs,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from greenhorn.llm.documents import repartition_if_small, select_texts
from greenhorn.llm.joins import broadcast_if_few
from greenhorn.llm.packing.bm25 import CorpusStatistics, ShardIndex
from greenhorn.llm.packing.search import (
    INDEX_DDL,
    group_by_shard,
    place_documents,
    positions_in_shard,
    build_inventory_row,
)
from greenhorn.llm.packing.windows import Packing
from greenhorn.llm.tokenizer import TextTokenizer
from greenhorn.llm.workers import release_memory, share
from greenhorn.sources.scratch import Scratch

# Each document counts as at least 1 / DOCUMENTS_PER_SHARD of a shard, which also bounds a shard's document count.
DOCUMENTS_PER_SHARD = 1 << 13
OUTPUT_ID_DTYPE = np.dtype("<u4")
PIECE_DDL = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    scratch: Scratch,
    *,
    end_id: int,
    packing: Packing = Packing(),
) -> DataFrame:
    """Tokenise each full ``text``, append ``end_id``, and split the result into pieces that fill sequences without gaps.

    Returns one row per piece: its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``sequence_id`` and ``offset`` within that sequence, and its ``ids`` as little-endian unsigned 32-bit integers.

    A sequence starts with a seed document, whose terms form the query, and continues with the highest-scoring documents
    not consumed by earlier sequences. Seeds are processed in order of a row hash, which also breaks score ties.

    Each input row is packed once, including duplicates and rows with a null id. A null or empty text yields only the end
    id, and an empty table yields no pieces. Any text that fits in a row is split across as many windows as needed.
    """
    spark = docs.sparkSession
    vocab_size = max(tokenizer.size, end_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    encoded_df = _encode(docs, tokenizer, end_id, id_dtype, scratch)
    sharded_df, num_shards, num_documents, num_tokens = _assign_shards(
        encoded_df, packing.shard_tokens
    )
    stats_bc = share(
        spark,
        CorpusStatistics(
            num_documents,
            num_tokens,
            _document_frequencies(encoded_df, vocab_size, id_dtype),
        ),
    )

    def build_index(shard: pa.Table) -> pa.Table:
        _, ids, offsets = _flatten_shard(shard, id_dtype)
        index_columns = {
            name: [value]
            for name, value in ShardIndex.of(ids, offsets, stats_bc.value)
            .as_columns()
            .items()
        }
        release_memory()
        return pa.table(
            build_inventory_row(shard["shard"][0].as_py(), np.diff(offsets))
            | index_columns
        )

    with Scratch(spark) as work_dir:
        index_df = work_dir.keep(
            group_by_shard(sharded_df, num_shards).applyInArrow(build_index, INDEX_DDL),
            "bm25_index",
        )
        stats_bc.destroy()
        cogrouped = group_by_shard(sharded_df, num_shards).cogroup(
            group_by_shard(place_documents(index_df, packing, scratch), num_shards)
        )
    return cogrouped.applyInArrow(
        lambda shard, placements: _build_pieces(
            *_flatten_shard(shard, id_dtype), placements
        ),
        PIECE_DDL,
    )


def assemble_sequences(
    pieces_df: DataFrame, *, pad_id: int, window: int = Packing.window
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the ``piece_offsets`` where attention resets, and ``ids``.

    The ids are padded to ``window`` unless their count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    num_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
        * OUTPUT_ID_DTYPE.itemsize
    )
    padded = rpad(
        ids, num_bytes.cast("int"), lit(np.array(pad_id, OUTPUT_ID_DTYPE).tobytes())
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences_df.select("sequence_id", "n_tokens", offsets, padded.alias("ids"))


def _encode(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    end_id: int,
    id_dtype: np.dtype,
    scratch: Scratch,
) -> DataFrame:
    """Tokenise the documents and persist their ``ids``, token count (``tokens``) and a unique ``row`` id."""
    tokenizer_bc = share(docs.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = tokenizer_bc.value.encode(batch["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            packed_ids = unflatten_bytes(ids, offsets * ids.itemsize, pa.binary())
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), packed_ids],
                ["doc_id", "tokens", "ids"],
            )

    encoded_df = repartition_if_small(select_texts(docs)).mapInArrow(
        encode_batches, "doc_id long, tokens long, ids binary"
    )
    persisted_df = scratch.keep(
        encoded_df.withColumn("row", monotonically_increasing_id()), "token_ids"
    )
    tokenizer_bc.destroy()
    return persisted_df


def _assign_shards(
    encoded_df: DataFrame, shard_tokens: int
) -> tuple[DataFrame, int, int, int]:
    """Return the documents with their sort hash (``turn``) and ``shard``, plus the shard, document and token counts.

    Each shard is a hash range, so any seed's neighbours are spread about evenly across shards. Rows with the same id
    and length are salted with their row id, which avoids skew even for a very large group of duplicates.
    """
    weight = greatest("tokens", lit(shard_tokens // DOCUMENTS_PER_SHARD))
    total_weight, num_documents, num_tokens = encoded_df.agg(
        F.sum(weight), count("*"), F.sum("tokens")
    ).first()
    num_shards = max(1, -(-(total_weight or 0) // shard_tokens))
    keyed_df = encoded_df.withColumn("key", xxhash64("doc_id", "tokens"))
    duplicate_keys_df = broadcast_if_few(
        keyed_df.groupBy("key").count().filter(col("count") > 1)
    )
    sort_hash = xxhash64("key", when(col("count") > 1, col("row")))
    shard = (
        least(floor((col("turn") / 2.0**64 + 0.5) * num_shards), lit(num_shards - 1))
        .cast("int")
        .alias("shard")
    )
    sharded_df = (
        keyed_df.join(duplicate_keys_df, "key", "left")
        .withColumn("turn", sort_hash)
        .select(shard, "turn", "doc_id", "ids")
    )
    return sharded_df, num_shards, num_documents, num_tokens or 0


def _flatten_shard(
    shard: pa.Table, id_dtype: np.dtype
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Sort a shard by ``turn`` and return its ``doc_id`` column, concatenated token ids and document offsets."""
    release_memory()
    shard = shard.sort_by(
        [("turn", "ascending"), ("doc_id", "ascending"), ("ids", "ascending")]
    )
    return shard["doc_id"], *_flatten_ids(shard["ids"].combine_chunks(), id_dtype)


def _build_pieces(
    doc_ids: pa.ChunkedArray, ids: np.ndarray, offsets: np.ndarray, placements: pa.Table
) -> pa.Table:
    """Build the ``PIECE_DDL`` rows for the placements of one shard's documents."""
    positions = positions_in_shard(placements)
    remaining = placements["left"].to_numpy()
    lengths = placements["length"].to_numpy()
    spans = zip((offsets[positions + 1] - remaining).tolist(), lengths.tolist())
    piece_ids = np.concatenate(
        [ids[start : start + length] for start, length in spans], dtype=OUTPUT_ID_DTYPE
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(positions),
            "start": np.diff(offsets)[positions] - remaining,
            "length": lengths,
            "doc_tokens": np.diff(offsets)[positions],
            "sequence_id": placements["sequence"],
            "offset": placements["offset"],
            "ids": unflatten_bytes(
                piece_ids,
                lengths_to_offsets(lengths) * OUTPUT_ID_DTYPE.itemsize,
                pa.binary(),
            ),
        }
    )


def _document_frequencies(
    encoded_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count the documents that contain each token id in the vocabulary."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            ids, offsets = _flatten_ids(batch["ids"], id_dtype)
            counts += np.bincount(
                count_pairs(ids, offsets_to_row_indices(offsets))[0],
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    totals_df = (
        encoded_df.select("ids")
        .mapInArrow(count_partition, "term long, documents long")
        .groupBy("term")
        .sum("documents")
    )
    terms, frequencies = (column.to_numpy() for column in totals_df.toArrow().columns)
    return np.bincount(terms, frequencies, vocab_size)


def _flatten_ids(
    packed_ids: pa.Array, id_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed_ids)
    return data.view(id_dtype), offsets // id_dtype.itemsize

"""Iterative nearest-neighbour search over the sharded index, assigning documents to sequences.

Each round uses the first unused documents as seeds. Their terms are broadcast, each shard returns its top-scoring
unused documents, and Spark merges the results into one page per seed. The pages have a fixed total size and are
processed in a single task, so that no neighbour is assigned twice. Placements and the remaining token counts per
document are persisted as tables on shared storage.

A document id holds the shard number in its high bits and the position within that shard in its low ``POSITION_BITS``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from itertools import chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftright

from greenhorn.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from greenhorn.llm.packing.blocks import SeedQueries
from greenhorn.llm.packing.bm25 import INDEX_DTYPES, ShardIndex, top_k_per_row
from greenhorn.llm.packing.windows import (
    Packing,
    NeighbourPage,
    Placement,
    fill_windows,
)
from greenhorn.llm.workers import release_memory, share
from greenhorn.session import cores
from greenhorn.sources.scratch import Scratch

log = logging.getLogger(__name__)

# One row per shard: the remaining tokens per document (``left``), their sum, and the number of ``unused`` documents.
INVENTORY_DDL = "shard int, left binary, tokens long, unused long"
INDEX_DDL = f"{INVENTORY_DDL}, {', '.join(f'{name} binary' for name in INDEX_DTYPES)}"
PAGE_DDL = "seed long, left int, everything boolean, neighbours binary"
PLACEMENT_DDL = ", ".join(f"{name} long" for name in Placement._fields)
POSITION_BITS = 16
REMAINING_DTYPE = np.dtype("<i4")
HIT_DTYPE = np.dtype([("position", "<u2"), ("score", "<i4"), ("left", REMAINING_DTYPE)])
NEIGHBOUR_DTYPE = np.dtype([("document", "<i8"), ("left", REMAINING_DTYPE)])
# Pages are read lazily in chunks of this many neighbours, since most windows fill up long before the page ends.
PAGE_CHUNK_SIZE = 32
# Number of hits that a shard returns beyond its proportional share of a page.
EXTRA_HITS = 8
# A shard's inventory takes at most about 32 KB. Above this many shards, it is joined to the index with a shuffle.
MAX_BROADCAST_SHARDS = 1000


class _SeedBatch(NamedTuple):
    documents: np.ndarray
    left: np.ndarray
    queries: SeedQueries


def build_inventory_row(shard: int, remaining: np.ndarray) -> dict[str, pa.Array]:
    """Build the ``INVENTORY_DDL`` columns for one shard."""
    counts = {
        "left": remaining.astype(REMAINING_DTYPE).tobytes(),
        "tokens": int(remaining.sum()),
        "unused": int(np.count_nonzero(remaining)),
    }
    return {
        "shard": pa.array([shard], pa.int32()),
        **{name: pa.array([value]) for name, value in counts.items()},
    }


def positions_in_shard(placements: pa.Table) -> np.ndarray:
    """Return the position of each placement's document within its shard."""
    return placements["document"].to_numpy() & ((1 << POSITION_BITS) - 1)


def group_by_shard(df: DataFrame, num_partitions: int) -> GroupedData:
    """Repartition and group by ``shard``, deriving it from ``document`` if the column is missing."""
    if "shard" not in df.columns:
        df = df.withColumn("shard", shiftright("document", POSITION_BITS).cast("int"))
    return df.repartitionById(num_partitions, "shard").groupBy("shard")


def place_documents(
    index_df: DataFrame, packing: Packing, scratch: Scratch
) -> DataFrame:
    """Place all tokens of a persisted index (``INDEX_DDL``) and return the persisted placements (``PLACEMENT_DDL``).

    If most seeds in a round have their pages exhausted by other seeds, the next round uses fewer seeds with longer pages.
    """
    spark = index_df.sparkSession
    inventory_df = index_df.drop(*INDEX_DTYPES)
    reader = spark.read.schema(PLACEMENT_DDL)
    paths = []
    num_seeds = packing.seeds
    previous_seeds = []
    corpus_tokens = 0
    with Scratch(spark) as work_dir:
        while (current_round := _PackingRound(index_df, inventory_df, packing)).unused:
            seeds = current_round.first_unused(min(2 * num_seeds, packing.seeds))
            retry_ratio = (
                np.isin(previous_seeds, seeds["document"]).mean()
                if len(previous_seeds)
                else 0
            )
            num_seeds = (
                max(num_seeds // 2, 1)
                if retry_ratio > 1 / 2
                else num_seeds if retry_ratio > 1 / 8 else len(seeds)
            )
            seeds, corpus_tokens = (
                seeds.slice(0, num_seeds),
                corpus_tokens or current_round.tokens,
            )

            paths.append(scratch.folder("placements"))
            current_round.write_placements(
                seeds,
                (corpus_tokens - current_round.tokens) // packing.window,
                paths[-1],
            )
            inventory_df, previous_seeds = (
                work_dir.keep(
                    current_round.stock_after(reader.parquet(paths[-1])), "stock"
                ),
                seeds["document"],
            )
            log.info(
                "round %d: %d seeds searched %d unused documents",
                len(paths),
                len(seeds),
                current_round.unused,
            )
    return reader.parquet(*paths)


class _PackingRound:
    """One search round over the index and inventory of the shards that still have unused documents."""

    def __init__(self, index_df: DataFrame, inventory_df: DataFrame, packing: Packing):
        self._packing = packing
        self._stock = inventory_df.filter(col("unused") > 0)
        totals_df = self._stock.agg(
            F.count("*"), F.min("shard"), F.sum("unused"), F.sum("tokens")
        )
        self._shards, first_shard, self.unused, self.tokens = totals_df.first()
        hinted_df = (
            broadcast(self._stock)
            if self._shards <= MAX_BROADCAST_SHARDS
            else self._stock
        )
        self._open = (
            index_df.filter(col("shard") >= first_shard)
            .select("shard", *INDEX_DTYPES)
            .join(hinted_df, "shard")
        )

    def first_unused(self, count: int) -> pa.Table:
        """Return the first ``count`` unused documents with their remaining token counts (``left``) and all their ``terms``."""
        quotas = {}
        for shard, num_unused in (
            self._stock.select("shard", "unused").orderBy("shard").take(count)
        ):
            if count > 0:
                quotas[shard], count = count, count - num_unused

        def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, remaining, index in _deserialize_shards(batches):
                is_seed = (remaining > 0) & (np.cumsum(remaining > 0) <= quotas[shard])
                documents = (shard << POSITION_BITS) + np.flatnonzero(is_seed)
                terms = unflatten_lists(*index.among(is_seed).terms_by_document())
                yield pa.record_batch(
                    {"document": documents, "left": remaining[is_seed], "terms": terms}
                )

        seed_shards_df = self._open.filter(col("shard") <= max(quotas))
        seeds_df = seed_shards_df.mapInArrow(
            select_seeds, "document long, left int, terms array<int>"
        )
        return seeds_df.toArrow().sort_by("document")

    def write_placements(self, seeds: pa.Table, first_sequence: int, path: str) -> None:
        """Search for the neighbours of ``seeds``, fill their windows and write the placements to ``path``."""
        packing = self._packing
        queries = SeedQueries.of(*flatten_lists(seeds["terms"].combine_chunks()))
        seeds_bc = share(
            self._open.sparkSession,
            _SeedBatch(seeds["document"].to_numpy(), seeds["left"].to_numpy(), queries),
        )

        def build_placements(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            placements = np.array(
                list(
                    fill_windows(_deserialize_pages(batches), first_sequence, packing)
                ),
                np.int64,
            )
            yield pa.record_batch(
                list(placements.reshape(-1, len(Placement._fields)).T),
                Placement._fields,
            )

        pages_df = (
            self._pages(seeds_bc, len(seeds), len(queries.blocks))
            .repartition(1)
            .sortWithinPartitions("seed")
        )
        pages_df.mapInArrow(build_placements, PLACEMENT_DDL).write.parquet(path)
        seeds_bc.destroy()

    def stock_after(self, placements_df: DataFrame) -> DataFrame:
        """Return the inventory (``INVENTORY_DDL``) with the placed tokens subtracted."""

        def subtract_placed(inventory: pa.Table, placements: pa.Table) -> pa.Table:
            remaining = np.frombuffer(
                inventory["left"][0].as_buffer(), REMAINING_DTYPE
            ).copy()
            np.subtract.at(
                remaining,
                positions_in_shard(placements),
                placements["length"].to_numpy(),
            )
            return pa.table(
                build_inventory_row(inventory["shard"][0].as_py(), remaining)
            )

        num_partitions = min(self._shards, cores(placements_df.sparkSession))
        return (
            group_by_shard(self._stock, num_partitions)
            .cogroup(group_by_shard(placements_df, num_partitions))
            .applyInArrow(subtract_placed, INVENTORY_DDL)
        )

    def _pages(
        self, seeds_bc: Broadcast[_SeedBatch], num_seeds: int, num_blocks: int
    ) -> DataFrame:
        """Return each seed's top-scoring unused documents. A single seed gets enough of them to fill any window."""
        extra_hits = max(EXTRA_HITS, self._packing.window // num_seeds)
        page_size = max(self._packing.neighbours // num_seeds, extra_hits)
        num_unused = self.unused

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, remaining, index in _deserialize_shards(batches):
                positions = np.flatnonzero(remaining)
                k = min(
                    ceil(page_size * len(positions) / num_unused) + extra_hits,
                    len(positions),
                )
                for block, scores in enumerate(
                    index.among(remaining > 0).scores(seeds_bc.value.queries)
                ):
                    top_indices, scores = top_k_per_row(scores, k)
                    hits = np.rec.fromarrays(
                        [
                            positions[top_indices],
                            scores,
                            remaining[positions[top_indices]],
                        ],
                        HIT_DTYPE,
                    ).tobytes()
                    result = {
                        "shard": [shard],
                        "more": [k < len(positions)],
                        "hits": [hits],
                    }
                    yield pa.record_batch({"block": np.int32([block]), **result})
            release_memory()

        results_df = self._open.mapInArrow(
            search_shards, "block int, shard long, more boolean, hits binary"
        )
        by_block = results_df.repartitionById(num_blocks, "block").groupBy("block")
        return by_block.applyInArrow(
            lambda results: _merged(results, seeds_bc.value, page_size), PAGE_DDL
        )


def _deserialize_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, ShardIndex]]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield row["shard"].as_py(), np.frombuffer(
                row["left"].as_buffer(), REMAINING_DTYPE
            ), ShardIndex.from_columns(row)


def _merged(results: pa.Table, seeds: _SeedBatch, page_size: int) -> pa.Table:
    """Merge the per-shard hits for one block of seeds into pages. A page ends once any truncated shard runs out of hits."""
    results, block = (
        results.sort_by("shard"),
        seeds.queries.blocks[results["block"][0].as_py()],
    )
    seed_ids = seeds.documents[block.seeds]
    remaining = seeds.left[block.seeds]
    shard_hits = [
        np.frombuffer(hits.as_buffer(), HIT_DTYPE).reshape(len(seed_ids), -1)
        for hits in results["hits"]
    ]
    hits = np.hstack(shard_hits)
    shard_offsets = lengths_to_offsets([part.shape[1] for part in shard_hits])
    order = np.argsort(-hits["score"], axis=1, kind="stable")[:, :page_size]
    ends_page = np.isin(order, shard_offsets[1:][results["more"].to_numpy()] - 1)
    in_page = np.cumsum(ends_page, axis=1) == ends_page

    page_hits = np.take_along_axis(hits, order, axis=1)[in_page]
    page_offsets = lengths_to_offsets(in_page.sum(axis=1))
    shards = results["shard"].to_numpy()[
        offsets_to_row_indices(shard_offsets)[order[in_page]]
    ]
    is_exhaustive = np.full(
        len(seed_ids),
        shard_offsets[-1] <= page_size and not any(results["more"].to_pylist()),
    )
    neighbours = np.rec.fromarrays(
        [(shards << POSITION_BITS) + page_hits["position"], page_hits["left"]],
        NEIGHBOUR_DTYPE,
    )
    pages = unflatten_bytes(
        np.frombuffer(neighbours, np.uint8),
        page_offsets * NEIGHBOUR_DTYPE.itemsize,
        pa.binary(),
    )
    return pa.table(
        {
            "seed": seed_ids,
            "left": remaining,
            "everything": is_exhaustive,
            "neighbours": pages,
        }
    )


def _deserialize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[NeighbourPage]:
    for page in chain.from_iterable(batch.to_struct_array() for batch in batches):
        neighbours = _iter_neighbours(
            np.frombuffer(page["neighbours"].as_buffer(), NEIGHBOUR_DTYPE)
        )
        yield NeighbourPage(
            chain([(page["seed"].as_py(), page["left"].as_py())], neighbours),
            page["everything"].as_py(),
        )


def _iter_neighbours(neighbours: np.ndarray) -> Iterator[tuple[int, int]]:
    for start in range(0, len(neighbours), PAGE_CHUNK_SIZE):
        yield from neighbours[start : start + PAGE_CHUNK_SIZE].tolist()

"""Spark similarity join: remove exact duplicates, block the remaining texts, and search each cell in one task.

A block too large for one task is split into tiles. A cell is a single tile or a pair of tiles from the same block.
Shingles are compared by their 64-bit hashes; everything else is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from greenhorn.llm.documents import repartition_if_small, select_texts
from greenhorn.llm.exact_dedup import duplicate_groups
from greenhorn.llm.jaccard.bitmaps import (
    BAND_TILES,
    assign_candidate_tiles,
    with_bitmaps,
)
from greenhorn.llm.jaccard.blocks import BLOCK_KEYS, block_members, prefilter_documents
from greenhorn.llm.jaccard.components import connected_components
from greenhorn.llm.jaccard.divide_skip import LINK_SCHEMA, search_cell
from greenhorn.llm.jaccard.shingles import Similarity, shingle_sets
from greenhorn.llm.joins import broadcast_if_few, join_salted, filter_by_ids
from greenhorn.operators.partitioning import repartition_evenly
from greenhorn.sources.scratch import Scratch

CELL_KEYS = [*BLOCK_KEYS, "first_tile", "second_tile"]
TILE_SHINGLES = 250_000
# Each set counts as at least this many shingles when sizing tiles, which also bounds the number of sets per tile.
MIN_WEIGHT = 1_000
# Each set-to-cell assignment takes about 100 bytes.
MAX_BROADCAST_ASSIGNMENTS = 500_000


def near_duplicate_groups(
    docs: DataFrame,
    scratch: Scratch,
    similarity: Similarity = Similarity(),
    *,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's smallest id).

    Full texts are tokenized on ASCII whitespace, with A-Z lowercased. A text that is null or has no words matches
    nothing. Each input row produces one output row, including repeated rows. Different texts with the same id all
    contribute matches to that id, which gets the largest ``n_shingles``. A null id gets the component of its exact
    duplicates, or null if it has none. Empty input returns no rows. Very long texts are shingled in full, and each
    shingle set is stored in a single row at 8 bytes per word.

    Documents that are already connected are not compared again, so a very large cluster of near-duplicates takes
    linear time. Block members outside the block's main component, such as pages that share a template, go through the
    bitmap filter first, and their sets are replicated only to tiles that contain a candidate match.
    """
    with Scratch(docs.sparkSession) as work_dir:
        join = _SimilarityJoin(docs, similarity, tile_shingles, work_dir)
        sizes = join.sizes.select("doc_id", col("size").alias("n_shingles"))
        canonical = sizes.join(join.components(), "doc_id", "left").withColumn(
            "original", _null_safe_key("doc_id")
        )
        id_mapping = join.copies.select(
            "doc_id", _null_safe_key("keep_id").alias("original")
        )
        canonical = canonical.drop("doc_id").join(
            id_mapping.groupBy("original").count(), "original"
        )
        joined = join_salted(
            id_mapping,
            work_dir.keep(canonical, "originals"),
            ["original"],
            size="count",
            spread_by="doc_id",
        )
        canonical_component = coalesce("component", "original.id")
        component = when(col("n_shingles") > 0, canonical_component).otherwise(
            col("doc_id")
        )
        return scratch.keep(
            joined.select("doc_id", "n_shingles", component.alias("component_id")),
            "near_duplicates",
        )


def similar_pairs(
    docs: DataFrame,
    scratch: Scratch,
    similarity: Similarity = Similarity(),
    *,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and a mapping from each document to its canonical id.

    Each pair has a ``doc_id``, a larger ``other_id``, and the sizes of their ``intersection`` and ``union``. Pairs
    refer to a text by its smallest id, which the second DataFrame gives as ``keep_id`` for each ``doc_id``. Edge cases
    are handled as in :func:`near_duplicate_groups`, which is cheaper if only the clusters are needed.
    """
    with Scratch(docs.sparkSession) as work_dir:
        join = _SimilarityJoin(docs, similarity, tile_shingles, work_dir)
        pairs = scratch.keep(join.every_link(), "similar_pairs")
        return pairs, scratch.keep(join.copies.select("doc_id", "keep_id"), "text_ids")


class _SimilarityJoin:
    """Materializes the intermediate tables of a similarity join and runs searches over them."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        tile_shingles: int,
        work_dir: Scratch,
    ):
        self.similarity = similarity
        self.tile_shingles = tile_shingles
        self.work = work_dir
        texts = repartition_if_small(select_texts(docs))
        self.copies = duplicate_groups(docs, work_dir, compare_texts=False)
        keep_flags = self.copies.groupBy("doc_id").agg(bool_or("kept").alias("kept"))
        self.sizes = prefilter_documents(
            filter_by_ids(texts, keep_flags.where(~col("kept")), "anti"),
            similarity,
            work_dir,
        )
        candidates = filter_by_ids(texts, self.sizes.where("may_link"), "semi")
        # Document ids may repeat, so each set gets a surrogate key, which is stable once materialized.
        keyed_sets = shingle_sets(candidates, similarity.words).withColumn(
            "set", monotonically_increasing_id()
        )
        self.sets = work_dir.keep(keyed_sets, "shingle_sets")

        memberships = work_dir.keep(
            block_members(self.sets, similarity, work_dir), "block_visits"
        )
        blocks = memberships.groupBy(*BLOCK_KEYS).agg(
            count("*").alias("members"),
            self._tiles(lit(True)).alias("tiles"),
            max_by("set", when(col("indexed"), struct("typicality", "set"))).alias(
                "hub"
            ),
        )
        blocks = blocks.where((col("members") > 1) & col("hub").isNotNull())
        self.members = work_dir.keep(
            join_salted(
                memberships, blocks, BLOCK_KEYS, size="members", spread_by="set"
            ),
            "block_members",
        )

    def components(self) -> DataFrame:
        """Compute the connected components in two passes.

        The first pass searches each tile together with its block's ``hub``, the indexed member with the highest
        ``typicality``. The second searches multi-tile blocks for the matches that the first pass missed.
        """
        is_hub = col("set") == col("hub")
        tiles = when(is_hub, sequence(lit(0), col("tiles") - 1)).otherwise(
            array(_assign_tile("tiles"))
        )
        cells = self.members.withColumn("tile", explode(tiles))
        cells = cells.withColumns(
            {"first_tile": "tile", "second_tile": "tile", "component": "set"}
        )
        components = connected_components(
            self._search(cells, every_link=False), self.work
        )

        multi_tile_members = self.members.where(col("tiles") > 1)
        if not multi_tile_members.count():
            return components
        joined = multi_tile_members.join(self.sets.select("set", "doc_id"), "set").join(
            components, "doc_id", "left"
        )
        labeled = joined.withColumn("component", coalesce("component", "doc_id")).drop(
            "doc_id"
        )
        labeled = self.work.keep(labeled, "crowded_members")
        hubs = labeled.where(is_hub).select(
            *BLOCK_KEYS, "members", col("component").alias("main")
        )
        labeled = join_salted(
            labeled.drop("members"), hubs, BLOCK_KEYS, size="members", spread_by="set"
        )
        cells = self._tile_pairs(
            labeled.withColumn("settled", col("component") == col("main"))
        )
        new_edges = self.work.keep(
            self._search(cells, every_link=False).select("doc_id", "other_id"),
            "missed_links",
        )
        return (
            connected_components(new_edges.union(components), self.work)
            if new_edges.count()
            else components
        )

    def every_link(self) -> DataFrame:
        """Return all matching pairs by searching every pair of tiles in each block."""
        cells = self._tile_pairs(
            self.members.withColumns({"component": col("set"), "settled": lit(False)})
        )
        return (
            self._search(cells, every_link=True)
            .where(col("doc_id") != col("other_id"))
            .distinct()
        )

    def _tiles(self, condition: Column) -> Column:
        weight = when(
            condition, least(greatest("size", lit(MIN_WEIGHT)), lit(self.tile_shingles))
        ).otherwise(0)
        return ceil(F.sum(weight) / self.tile_shingles).cast("int")

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Assign members to cells that cover every pair in a block, except pairs pruned by component or bitmap."""
        similarity = self.similarity
        tiled = self.work.keep(self._in_tiles(members), "tiled_members")
        member_sets = self.sets.join(
            broadcast_if_few(tiled.select("set")), "set", "semi"
        )
        band = expr(f"tile div {BAND_TILES}")
        partner_bands = expr(f"sequence(0, last_partner div {BAND_TILES})")
        banded = tiled.join(with_bitmaps(member_sets), "set").withColumn(
            "partner", explode(partner_bands)
        )
        band_cols = {
            "first_band": least(band, "partner"),
            "second_band": greatest(band, "partner"),
        }
        banded = repartition_evenly(
            banded.withColumns(band_cols).drop("partner"), [*BLOCK_KEYS, *band_cols]
        )
        schema = (
            banded.drop("bitmap").withColumn("partner", col("tile")).schema.toNullable()
        )
        assignments = banded.groupBy(*BLOCK_KEYS, *band_cols).applyInArrow(
            lambda group: assign_candidate_tiles(group, similarity), schema
        )
        tile_cols = {
            "first_tile": least("tile", "partner"),
            "second_tile": greatest("tile", "partner"),
        }
        return assignments.withColumns(tile_cols)

    def _in_tiles(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``tile`` and the ``last_partner`` tile to compare it with.

        Unsettled tiles are numbered first. ``settled`` members are already in the hub's component, so they do not need
        to be compared with each other.
        """
        is_settled = col("settled")
        open_tiles = col("open_tiles")
        tile_counts = members.groupBy(*BLOCK_KEYS, "members").agg(
            self._tiles(~is_settled).alias("open_tiles"),
            self._tiles(is_settled).alias("settled_tiles"),
        )
        tile_counts = tile_counts.where(open_tiles > 0)
        tiled = join_salted(
            members.drop("members"),
            tile_counts,
            BLOCK_KEYS,
            size="members",
            spread_by="set",
        )
        tile = when(is_settled, open_tiles + _assign_tile("settled_tiles")).otherwise(
            _assign_tile("open_tiles")
        )
        num_partners = open_tiles + when(is_settled, 0).otherwise(col("settled_tiles"))
        member_cols = [
            *BLOCK_KEYS,
            "set",
            "size",
            "indexed",
            "typicality",
            "component",
            "settled",
        ]
        return tiled.select(
            *member_cols, tile.alias("tile"), (num_partners - 1).alias("last_partner")
        )

    def _search(self, cells: DataFrame, every_link: bool) -> DataFrame:
        """Find the matching pairs in each cell.

        If the assignments are small enough to broadcast, only the assigned sets are shuffled, and only once.
        """
        similarity = self.similarity
        assignments = self.work.keep(
            cells.select(
                *CELL_KEYS, "set", "tile", "indexed", "typicality", "component"
            ),
            "seats",
        )
        assigned_sets = self.sets.join(
            broadcast_if_few(assignments, MAX_BROADCAST_ASSIGNMENTS), "set"
        )
        grouped = repartition_evenly(assigned_sets, CELL_KEYS).groupBy(*CELL_KEYS)
        return grouped.applyInArrow(
            lambda cell: search_cell(cell, similarity, every_link),
            from_arrow_schema(LINK_SCHEMA),
        )


def _assign_tile(tile_count_col: str) -> Column:
    return pmod(xxhash64("set", *BLOCK_KEYS), col(tile_count_col)).cast("int")


def _null_safe_key(column: str) -> Column:
    """Wrap an id column in a struct to make a null-safe join key."""
    return struct(col(column).alias("id"))

"""Spark jobs that build a Merkle manifest and audit rows against it.

The leaves of each group are numbered and split into aligned blocks, which tasks hash independently. The block roots
become the nodes of the next *tier* of blocks, and so on until each group is reduced to a single node, its subroot. The
subroots are combined in the same way. Witnesses are then propagated top-down, with one row per block. Texts are hashed
map-side, and neither texts nor leaf witnesses are ever shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    transform,
    when,
)

from greenhorn.llm.manifest.witnesses import WITNESS_DDL, MerkleAccumulator, TreeShape
from greenhorn.operators.ordering import with_prefix_sum
from greenhorn.operators.partitioning import repartition_evenly
from greenhorn.sources.scratch import Scratch

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# ``place`` is a node's index among the ``width`` nodes of its ``tree`` on that tier. ``tree`` is the hex-encoded group
# value, which preserves the group's byte order.
NODE_COLUMNS = ["tree", "place", "width", "digest"]
NODE_DDL = "tree string, place long, width long, digest string"
BLOCK_KEYS = ["tree", "block"]
PROOF_COLUMNS = ["doc_id", "leaf", "subroot", "root", "witness"]
NULL_GROUP, ALL_GROUPS = "", "all"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's ``fields``, each serialized as ``<byte length>:<text>``, or ``-`` if null."""
    string_cols = [col(name).cast("string") for name in fields]
    return sha2(
        concat(
            *(
                coalesce(concat(octet_length(x), lit(":"), x), lit("-"))
                for x in string_cols
            )
        ),
        256,
    )


def folded_root(leaf: Column, witness: Column) -> Column:
    """Recompute the Merkle root from a leaf and the sibling digests in its witness."""
    return aggregate(
        witness,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def siblings_of(witness: Column) -> Column:
    """Concatenate the sibling digests of a witness, level by level and from left to right."""
    return array_join(
        transform(witness, lambda step: concat(step["left"], step["right"])), ""
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's materialized ``leaves`` and the witnesses of their ``blocks``. Build one with :meth:`of`."""

    fields: tuple[str, ...]
    shape: TreeShape
    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        scratch: Scratch,
        *,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        group: str = "lang",
        shape: TreeShape = TreeShape(),
    ) -> Manifest:
        """Build a manifest by hashing each row's ``fields`` into a leaf.

        The leaves of each ``group`` are sorted by ``doc_id`` and hashed into a subroot. Subroots are sorted by the
        bytes of their group and hashed into the root. A trailing run of siblings is hashed even if it has only one
        node; only a group's sole node, or a sole subroot, is left unchanged.

        Null ids and null groups sort first, and a null field hashes differently from an empty one. Each duplicate row
        gets its own leaf, and ties on id are broken by leaf digest. Texts of any length are hashed in full, in linear
        time. Empty input produces a manifest with no leaves and no root.
        """
        tree_key = coalesce(
            concat(lit("0x"), F.hex(col(group).cast("string"))), lit(NULL_GROUP)
        )
        with Scratch(docs.sparkSession) as work_dir:
            hashed = work_dir.keep(
                docs.select(tree_key.alias("tree"), *_identity_columns(fields)),
                "hashed_rows",
            )
            leaves = scratch.keep(
                _with_positions(hashed, ["doc_id", "digest"], work_dir), "leaves"
            )
            subroots, lower_tiers = _build_tiers(leaves, shape, work_dir)

            subroot_nodes = subroots.select(
                lit(ALL_GROUPS).alias("tree"), "digest", col("tree").alias("group")
            )
            groups = work_dir.keep(
                _with_positions(subroot_nodes, ["group"], work_dir), "subroots"
            )
            root, upper_tiers = _build_tiers(groups, shape, work_dir)

            parents = root.selectExpr(
                "tree",
                "0L AS block",
                "digest AS root",
                f"CAST(array() AS {WITNESS_DDL}) AS witness",
            )
            parents = _with_witnesses(
                groups, _propagate_witnesses(parents, upper_tiers, shape), shape
            )
            parents = parents.selectExpr(
                "group AS tree", "0L AS block", "digest AS subroot", "root", "witness"
            )
            return cls(
                tuple(fields),
                shape,
                leaves,
                scratch.keep(
                    _propagate_witnesses(parents, lower_tiers, shape), "blocks"
                ),
            )

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or ``None`` if the dataset is empty."""
        return next((row.root for row in self.blocks.take(1)), None)

    def proofs(self) -> DataFrame:
        """Return each leaf's inclusion proof: ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``witness``."""
        return (
            _with_witnesses(self.leaves, self.blocks, self.shape)
            .withColumnRenamed("digest", "leaf")
            .select(PROOF_COLUMNS)
        )

    def audit(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """Verify each row of ``docs``, which may be any subset of the dataset, using the witness for its id.

        Returns the columns of :meth:`proofs`, the ``folded_root`` recomputed from the row's current contents, and
        ``verified``, which is true if that equals the root. If several leaves share an id, a row is matched to one with
        the same digest. Of the rows without an exact match, one per id falls back to a leaf that no row matches. Any
        row still unmatched has null proof columns and is not verified.
        """
        matches = _match_leaves(
            docs.select(_identity_columns(self.fields)), self.leaves, scratch
        )
        nodes = self.leaves.select(NODE_COLUMNS).join(
            matches.dropna(subset="place"), ["tree", "place"], "left"
        )
        matched_proofs = _with_witnesses(
            nodes, self.blocks, self.shape, only_with="copies"
        )
        all_rows = matched_proofs.unionByName(
            matches.filter(col("place").isNull()), allowMissingColumns=True
        )
        recomputed = all_rows.withColumn(
            "folded_root", folded_root(col("shown"), col("witness"))
        )
        verified = coalesce(col("folded_root") == col("root"), lit(False)).alias(
            "verified"
        )
        exploded = recomputed.withColumn("copy", explode(sequence(lit(1), "copies")))
        return exploded.withColumnRenamed("digest", "leaf").select(
            *PROOF_COLUMNS, "folded_root", verified
        )


def _identity_columns(fields: Sequence[str]) -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(fields).alias("digest"),
    ]


def _with_positions(
    nodes: DataFrame, order_by: Sequence[str], work_dir: Scratch
) -> DataFrame:
    """Add each node's index (``place``) and its tree's node count (``width``), avoiding a single-task sort per tree."""
    numbered = with_prefix_sum(
        nodes.withColumn("one", lit(1)), ["tree"], order_by, "one", work_dir
    )
    return numbered.drop("one").withColumnsRenamed(
        {"before": "place", "total": "width"}
    )


def _match_leaves(
    audited_rows: DataFrame, leaves: DataFrame, scratch: Scratch
) -> DataFrame:
    """Match audited rows to manifest leaves.

    Returns one row per distinct ``doc_id`` and digest (``shown``), with its row count (``copies``) and the ``tree`` and
    ``place`` of the matched leaf.
    """
    position, copies = col("seat"), col("copies")
    leaf_positions = leaves.select(
        "doc_id", "digest", struct("tree", "place").alias("seat")
    )
    versions = leaf_positions.unionByName(
        audited_rows, allowMissingColumns=True
    ).groupBy(struct("doc_id").alias("id"), "digest")
    versions = versions.agg(
        F.min(position).alias("seat"), count_if(position.isNull()).alias("copies")
    )
    versions = scratch.keep(versions, "versions")
    unmatched = versions.filter(position.isNull() | (copies == 0)).groupBy("id")
    fallbacks = unmatched.agg(
        F.min(when(copies > 0, col("digest"))).alias("digest"),
        F.min(position).alias("vacant"),
    )
    matches = versions.filter(copies > 0).join(fallbacks, ["id", "digest"], "left")
    matches = matches.withColumn("seat", coalesce(position, "vacant"))
    return matches.selectExpr("id.doc_id", "digest AS shown", "copies", "seat.*")


def _group_by_block(nodes: DataFrame, shape: TreeShape) -> GroupedData:
    return repartition_evenly(
        nodes.withColumn("block", expr(f"place div {shape.block_nodes}")), BLOCK_KEYS
    ).groupBy(*BLOCK_KEYS)


def _build_accumulator(block: pa.Table, shape: TreeShape) -> MerkleAccumulator:
    return MerkleAccumulator.over(
        block["digest"].to_pylist(),
        shape.arity,
        shape.levels_over(block["width"][0].as_py()),
    )


def _build_tiers(
    nodes: DataFrame, shape: TreeShape, work_dir: Scratch
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the root of each tree and the intermediate tiers between ``nodes`` and those roots, lowest first."""

    def compute_block_root(block: pa.Table) -> pa.Table:
        (first_row,) = block.slice(0, 1).to_pylist()
        root = _build_accumulator(block.sort_by("place"), shape).root
        num_blocks = -(-first_row["width"] // shape.block_nodes)
        return pa.table(
            [[first_row["tree"]], [first_row["block"]], [num_blocks], [root]],
            NODE_COLUMNS,
        )

    tree_roots = nodes.select(NODE_COLUMNS).limit(0)
    tiers = []
    while True:
        block_roots = work_dir.keep(
            _group_by_block(nodes.select(NODE_COLUMNS), shape).applyInArrow(
                compute_block_root, NODE_DDL
            ),
            "block_roots",
        )
        tree_roots = tree_roots.union(block_roots.filter(col("width") == 1))
        nodes = block_roots.filter(col("width") > 1)
        if nodes.isEmpty():
            return tree_roots, tiers
        tiers.append(nodes)


def _propagate_witnesses(
    parents: DataFrame, tiers: Sequence[DataFrame], shape: TreeShape
) -> DataFrame:
    """Propagate each tree root's witness in ``parents`` down through ``tiers``, returning one row per bottom block."""
    for nodes in reversed(tiers):
        child_blocks = (
            _with_witnesses(nodes, parents, shape)
            .withColumnRenamed("place", "block")
            .select(parents.columns)
        )
        parents = parents.join(nodes.filter(col("place") == 0), "tree", "anti").union(
            child_blocks
        )
    return parents


def _with_witnesses(
    nodes: DataFrame, parents: DataFrame, shape: TreeShape, only_with: str = "digest"
) -> DataFrame:
    """Join each node to its block's row in ``parents`` and extend that row's ``witness`` down to the node.

    All nodes contribute to the hashes, but those with a null in the ``only_with`` column are left out of the result.
    """
    node_cols = nodes.columns
    parent_cols = [
        name for name in parents.columns if name not in (*BLOCK_KEYS, "witness")
    ]

    def extend_witnesses(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        if not len(indices := np.flatnonzero(block[only_with].is_valid())):
            return pa.table({})
        witnesses = _build_accumulator(block, shape).witnesses(
            indices, parent["witness"][0].as_py()
        )
        parent_arrays = [
            pa.repeat(parent[name][0], len(indices)) for name in parent_cols
        ]
        return pa.table(
            [*block.select(node_cols).take(indices).columns, *parent_arrays, witnesses],
            [*node_cols, *parent_cols, "witness"],
        )

    columns_ddl = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*nodes.dtypes, *parents.select(parent_cols).dtypes]
    )
    # Both sides of the cogroup can share lineage. Re-alias the columns to avoid ambiguous references.
    grouped_parents = repartition_evenly(
        parents.toDF(*parents.columns), BLOCK_KEYS
    ).groupBy(*BLOCK_KEYS)
    return (
        _group_by_block(nodes, shape)
        .cogroup(grouped_parents)
        .applyInArrow(extend_witnesses, f"{columns_ddl}, witness {WITNESS_DDL}")
    )

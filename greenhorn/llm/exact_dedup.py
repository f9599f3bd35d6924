"""Exact deduplication of texts by a tree merge of sorted runs of digests.

Each batch of documents becomes a sorted run. Nodes then exchange runs in binomial rounds: in each round, a node
keeps the digests whose prefix matches additional bits of its node id and sends the rest to its peers. Each digest
range is therefore reduced along its own binomial tree, every node is the root of one tree, and no node holds more
than its share. Duplicates are aggregated at every level, so even a very large group takes only one entry per run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from greenhorn.llm.batches import unflatten_bytes, flatten_bytes, run_starts
from greenhorn.llm.documents import select_texts
from greenhorn.llm.joins import join_salted, filter_by_ids
from greenhorn.session import cores
from greenhorn.sources.scratch import Scratch

# A fingerprint is a text's SHA-256 digest followed by its length and an independent hash, which guard against
# collisions. Entries are merged only if all three match.
DIGEST_BYTES, FINGERPRINT_BYTES = 32, 44
ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", f"S{FINGERPRINT_BYTES}"),
        ("rank", "<i8"),
        ("size", "<i8"),
        ("has_id", "?"),
    ]
)
ENTRIES_PER_NODE = 500_000
RUN_SCHEMA = pa.schema({"node": pa.int64(), "run": pa.binary()})
RUN_DDL = "node long, run binary"


class FingerprintCollision(RuntimeError):
    """Raised when two different texts have the same digest, length and secondary hash."""


def duplicate_groups(
    docs: DataFrame,
    scratch: Scratch,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 4,
    compare_texts: bool = True,
) -> DataFrame:
    """Group identical texts and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Full texts are compared without normalization, and null is treated as empty. Each input row produces one output
    row and counts toward its group's size. ``keep_id`` is the id retained for the group; repeats of the retained row
    are all marked ``kept``. A null ``doc_id`` is retained only if its group has no other id. Empty input returns no
    rows. Texts of any length are hashed on the map side, in linear time.

    ``fan_in`` is the number of peers whose runs a node merges per round, and must be a power of two.

    If ``compare_texts`` is set, the texts in each group are also compared byte for byte, and a mismatch raises
    :class:`FingerprintCollision`. This is the only step that shuffles text.
    """
    if keep not in ("smallest", "largest") or fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and fan_in a power of two"
        )
    # The merge keeps the minimum rank. Bitwise NOT reverses the id order, and applying it again restores the id.
    rank = bitwise_not if keep == "largest" else col
    texts = select_texts(docs)
    with Scratch(docs.sparkSession) as work_dir:
        fingerprints = work_dir.keep(
            texts.select("doc_id", fingerprint(col("text")).alias("fingerprint")),
            "fingerprints",
        )
        merged = _tree_merge_fingerprints(
            fingerprints.select("fingerprint", rank("doc_id").alias("rank")), fan_in
        )
        duplicates = merged.filter(col("group_size") > 1)
        groups = work_dir.keep(
            duplicates.select(
                "fingerprint", rank("rank").alias("keep_id"), "group_size"
            ),
            "groups",
        )
        members = join_salted(
            fingerprints,
            groups,
            ["fingerprint"],
            size="group_size",
            spread_by="doc_id",
            how="left",
        )
        keep_id = coalesce("keep_id", "doc_id")
        result = members.select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            col("doc_id").eqNullSafe(keep_id).alias("kept"),
            lower(F.hex(substring("fingerprint", 1, DIGEST_BYTES))).alias(
                "text_sha256"
            ),
        )
        result = scratch.keep(result, "duplicate_groups")
    if compare_texts:
        _verify_duplicates(
            filter_by_ids(texts, result.filter(col("group_size") > 1), "semi")
        )
    return result


def fingerprint(text: Column) -> Column:
    """Return a text's SHA-256 digest, byte length and xxHash64, concatenated into ``FINGERPRINT_BYTES`` bytes."""
    length = lpad(F.hex(octet_length(text)), 8, "0")
    secondary_hash = lpad(F.hex(xxhash64(text)), 16, "0")
    return unhex(concat(sha2(text, 256), length, secondary_hash))


def _tree_merge_fingerprints(ranked: DataFrame, fan_in: int) -> DataFrame:
    """Return one row per fingerprint, with its minimum ``rank`` and its ``group_size``."""
    num_nodes = max(cores(ranked.sparkSession), ranked.count() // ENTRIES_PER_NODE, 2)
    bits = (num_nodes - 1).bit_length()
    step = fan_in.bit_length() - 1
    leaf_partitioner, *partitioners = [
        partial(_partition_run, bits=bits, settled=min(bit + step, bits))
        for bit in range(0, bits, step)
    ]

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = _merge_runs([_entries(batch)])
            yield from leaf_partitioner(run, zlib.crc32(run.tobytes())).to_batches()

    def make_merge_fn(partitioner):
        return lambda received: partitioner(
            _merge_received_runs(received), received["node"][0].as_py()
        )

    runs = ranked.mapInArrow(build_leaf_runs, RUN_DDL)
    for partitioner in partitioners:
        runs = runs.groupBy("node").applyInArrow(make_merge_fn(partitioner), RUN_DDL)
    return runs.groupBy("node").applyInArrow(
        _root, "fingerprint binary, rank long, group_size long"
    )


def _entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.empty(len(batch), ENTRY_DTYPE)
    entries["fingerprint"] = flatten_bytes(batch["fingerprint"])[0].view(
        ENTRY_DTYPE["fingerprint"]
    )
    entries["rank"] = batch["rank"].fill_null(np.iinfo(np.int64).max)
    entries["has_id"] = batch["rank"].is_valid()
    entries["size"] = 1
    return entries


def _merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge runs, leaving one entry per fingerprint. The stable sort detects presorted runs and only merges them."""
    entries = np.concatenate(list(runs))
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    starts = run_starts(entries["fingerprint"])
    merged = entries[starts]
    for field, reducer in (
        ("rank", np.minimum),
        ("size", np.add),
        ("has_id", np.logical_or),
    ):
        merged[field] = reducer.reduceat(entries[field], starts)
    return merged


def _merge_received_runs(received: pa.Table) -> np.ndarray:
    return _merge_runs(
        np.frombuffer(run.as_buffer(), ENTRY_DTYPE) for run in received["run"]
    )


def _partition_run(run: np.ndarray, node: int, *, bits: int, settled: int) -> pa.Table:
    """Partition a run among the peers of ``node`` by digest prefix.

    A target node id has ``bits`` bits: the first ``settled`` come from the digest and the rest from ``node``.
    """
    remaining_bits = bits - settled
    prefixes = run["fingerprint"].astype("S4").view(">u4").astype(np.int64) >> (
        32 - settled
    )
    starts = run_starts(prefixes)
    target_nodes = prefixes[starts] << remaining_bits | node % (1 << remaining_bits)
    return pa.table(
        [target_nodes, [chunk.tobytes() for chunk in np.split(run, starts)[1:]]],
        schema=RUN_SCHEMA,
    )


def _root(received: pa.Table) -> pa.Table:
    run = _merge_received_runs(received)
    offsets = np.arange(len(run) + 1) * FINGERPRINT_BYTES
    fingerprints = unflatten_bytes(
        np.frombuffer(run["fingerprint"].tobytes(), np.uint8), offsets, pa.binary()
    )
    ranks = pa.array(run["rank"].copy(), mask=~run["has_id"])
    return pa.table(
        {"fingerprint": fingerprints, "rank": ranks, "group_size": run["size"].copy()}
    )


def _verify_duplicates(duplicates: DataFrame) -> None:
    """Raise :class:`FingerprintCollision` if different texts share a fingerprint.

    Identical texts are deduplicated on the map side, so even a very large group shuffles only one text per task.
    """
    text_counts = (
        duplicates.select("text").distinct().groupBy(fingerprint(col("text"))).count()
    )
    if num_collisions := text_counts.filter(col("count") > 1).count():
        raise FingerprintCollision(
            f"{num_collisions} fingerprints stand for more than one text"
        )

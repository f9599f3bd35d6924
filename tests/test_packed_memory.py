"""A task that solves a packed run of weeks uses little memory beyond its links."""

from __future__ import annotations

import tracemalloc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from greenhorn.operators.pagerank.packed import _PackedRun
from greenhorn.operators.pagerank.solver import Graph
from greenhorn.operators.pagerank.stopping import FixedPointRule
from greenhorn.settings import PageRankSettings

LINKS_PER_BATCH = 10_000


def generate_link_batches(num_links: int, num_users: int) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(1)
    zeros = np.zeros(LINKS_PER_BATCH, np.int32)
    ones = np.ones(LINKS_PER_BATCH, np.int32)
    constant_cols = dict.fromkeys(
        ["run", "since", "until", "src_relay", "tar_relay"], zeros
    ) | {"reach": ones}
    for _ in range(num_links // LINKS_PER_BATCH):
        src, tar = rng.integers(num_users, size=(2, LINKS_PER_BATCH)) << 32
        random_cols = {
            "src": src,
            "tar": tar,
            "weight": rng.integers(1, 4, LINKS_PER_BATCH),
        }
        yield pa.record_batch(
            {
                **constant_cols,
                **random_cols,
                "pagerank": pa.nulls(LINKS_PER_BATCH, pa.float64()),
            }
        )


def test_packed_run_peak_memory_is_under_100_bytes_per_link():
    num_links, num_users = 400_000, 40_000
    tracemalloc.start()
    try:
        run = _PackedRun(
            generate_link_batches(num_links, num_users),
            FixedPointRule(PageRankSettings()),
        )
        ranks = run.ranks(Graph("a", 0, num_links, False, num_links))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(ranks) == num_users and ranks[
        "pagerank"
    ].to_numpy().sum() == pytest.approx(1)
    assert peak_bytes < 100 * num_links

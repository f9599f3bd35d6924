"""Queries handle empty input tables and a run date before the first complete week."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from greenhorn import queries
from greenhorn.session import run_concurrently
from tests.sites import SiteBuilder

QUERIES = queries.get_entry_points()
EXPECTED_ROWS_ON_EMPTY_INPUT = {
    "corpus_load": 23,
    "corpus_link_audit": 9,
    "preprocess_tables": 5,
}


def test_every_query_runs_on_empty_tables(spark, tmp_path):
    input_dir = SiteBuilder().write(tmp_path)
    row_counts = run_concurrently(
        spark, lambda name: len(QUERIES[name](spark, input_dir).collect()), QUERIES
    )
    assert {
        name: count for name, count in zip(QUERIES, row_counts) if count
    } == EXPECTED_ROWS_ON_EMPTY_INPUT


@pytest.mark.parametrize(
    ("name", "standing"),
    [("pagerank_weekly_replay", "pagerank"), ("skill_feature", "ts")],
)
def test_all_standings_are_zero_without_a_complete_week(
    spark, odd_site, name, standing
):
    rows = QUERIES[name](
        spark, odd_site.folder, replace(queries.DEFAULTS, origin=date(2009, 8, 8))
    ).collect()
    assert {row[standing] for row in rows} == {0}

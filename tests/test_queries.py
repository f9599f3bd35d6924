"""Check every query that has an exact result against its SQL or brute-force reference implementation."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from greenhorn import queries
from greenhorn.queries import sql
from tests.compare import assert_tables_equal
from tests.expected import ExpectedResults

QUERIES = queries.get_entry_points()
# Absolute tolerances for floating-point sums, and for iterative results compared with direct solutions.
SUMMING_ERROR, ITERATION_ERROR = 1e-9, 1e-6
CASES = {
    **{
        (name, site): SUMMING_ERROR
        for name in QUERIES
        if name in sql.names()
        for site in ("sample", "odd")
    },
    **{
        (name, "odd"): ITERATION_ERROR
        for name in QUERIES
        if hasattr(ExpectedResults, name)
    },
}


@pytest.fixture(scope="module")
def sites(sample_site, odd_site) -> dict[str, ExpectedResults]:
    return {"sample": sample_site, "odd": odd_site}


@pytest.fixture(scope="module")
def results(request, spark, sites) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since a single query on tables this small leaves most cores idle."""

    def run_query(name: str, site: str):
        return QUERIES[name](spark, sites[site].folder).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["site"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "site"), CASES)
def test_query_returns_expected_rows(results, sites, name, site):
    expected = sites[site].table(name)
    assert expected.num_rows
    assert_tables_equal(
        results[name, site].result(), expected, absolute=CASES[name, site]
    )


def test_standing_leaders_returns_top_ten_per_tag_and_measure(spark, odd_site):
    standings = {}
    for row in odd_site.rows("pagerank_latest"):
        standings.setdefault((row["tag"], "pagerank"), {})[row["user_id"]] = row[
            "scaled"
        ]
    for row in odd_site.rows("skill_feature"):
        standings.setdefault((row["tag"], "skill"), {})[row["user_id"]] = (
            row["mu"] - 3 * row["sigma"]
        )

    leaders = (
        QUERIES["standing_leaders"](spark, odd_site.folder).orderBy("place").collect()
    )

    assert {(row.tag, row.measure) for row in leaders} == set(standings)
    for group_key, standings_by_user in standings.items():
        group_rows = [row for row in leaders if (row.tag, row.measure) == group_key]
        expected_top_ten = pytest.approx(
            sorted(standings_by_user.values(), reverse=True)[:10], abs=ITERATION_ERROR
        )
        assert [row.standing for row in group_rows] == expected_top_ten
        assert [
            standings_by_user[row.user_id] for row in group_rows
        ] == expected_top_ten
        assert [row.place for row in group_rows] == list(
            range(1, len({row.user_id for row in group_rows}) + 1)
        )


def test_every_weekly_graph_is_reported_as_converged(spark, odd_site):
    expected_graphs = [
        (row["tag"], row["week"], row["nodes"])
        for row in odd_site.rows("graph_growth")
        if row["nodes"]
    ]

    report = QUERIES["pagerank_convergence"](spark, odd_site.folder).collect()

    assert sorted(row[:3] for row in report) == sorted(expected_graphs)
    assert all(row.converged and 1 <= row.rounds < 200 for row in report)
    assert [row.total_rank for row in report] == pytest.approx([1] * len(report))

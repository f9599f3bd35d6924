"""Tests that compare PageRank at different levels of parallelism with direct solutions of the equations."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from greenhorn import PageRankSettings
from greenhorn.operators.contests import explode_entries
from greenhorn.operators.pagerank.links import build_contest_links, edges_to_links
from greenhorn.operators.pagerank.packed import split_into_runs
from greenhorn.operators.pagerank.ranks import WeeklyGraphs
from greenhorn.operators.pagerank.solver import Chunk, Graph
from greenhorn.operators.pagerank.walk import PowerIteration
from greenhorn.queries import DEFAULTS
from greenhorn.sources.schemas import CONTEST_EDGES
from greenhorn.sources.scratch import Scratch
from tests import brute_force
from tests.compare import assert_tables_equal, get_query_plan, to_sorted_tuples
from tests.faults import simulate_executor_loss
from tests.sites import create_contests_df, day

# The tag "big" has a tie, a self-loop, a dangling node, and a week without contests.
CONTESTS = [
    {
        "rank_id": [1, 2, 3, 4, 2],
        "rank": [1, 2, 2, 3, 4],
        "tags": ["big"],
        "asked": day(7),
    },
    {"rank_id": [3, 5], "tags": ["big", "small"], "asked": day(8)},
    {"rank_id": [6, 7], "rank": [1, 1], "tags": ["big"], "asked": day(9)},
    {"rank_id": [8, 1, 5], "tags": ["big"], "asked": day(21)},
]
FEW_TASKS = {}
# Every node with more than one link is treated as a hot key.
MANY_TASKS = {"task_links": 8}
# This damping factor reaches the same precision in fewer iterations.
FAST_CONVERGENCE_DAMPING = 0.3


def graphs(scratch, contests=CONTESTS, **model) -> WeeklyGraphs:
    settings = replace(DEFAULTS, pagerank=PageRankSettings(**model))
    entries_df = scratch.keep(
        explode_entries(create_contests_df(scratch.spark, *contests)), "entries"
    )
    return WeeklyGraphs(
        scratch.keep(build_contest_links(entries_df, settings), "links"),
        settings,
        scratch,
    )


def build_weekly_graphs(scratch, edges: dict, **model) -> WeeklyGraphs:
    rows = [("t", 0, src, tar, weight) for (src, tar), weight in edges.items()]
    links_df = scratch.keep(
        edges_to_links(scratch.spark.createDataFrame(rows, CONTEST_EDGES.ddl)), "links"
    )
    return WeeklyGraphs(
        links_df, replace(DEFAULTS, pagerank=PageRankSettings(**model)), scratch
    )


def count_cumulative_edges(tag: str, week: int, contests=CONTESTS) -> Counter:
    contests_to_date = [
        contest
        for contest in contests
        if tag in contest["tags"] and contest["asked"] < day(7 * week + 7)
    ]
    rankings = [
        list(zip(contest["rank_id"], contest.get("rank", range(9))))
        for contest in contests_to_date
    ]
    return Counter(
        (src, tar)
        for ranking in rankings
        for src, src_rank in ranking
        for tar, tar_rank in ranking
        if tar_rank < src_rank
    )


@pytest.fixture
def first_walk(monkeypatch) -> dict:
    """Capture the query ``plan``, ``rounds`` and ``links`` per partition of the first ``PowerIteration.follow`` call."""
    captured = {}
    original_follow = PowerIteration.follow

    def spy_follow(power_iteration, ranks, rounds):
        result_df = original_follow(power_iteration, ranks, rounds)
        if not captured:
            partition_counts = (
                power_iteration._links.groupBy(spark_partition_id()).count().collect()
            )
            captured.update(
                plan=get_query_plan(result_df),
                rounds=rounds,
                links=[count for _, count in partition_counts],
            )
        return result_df

    monkeypatch.setattr(PowerIteration, "follow", spy_follow)
    return captured


def test_reaches_known_fixed_point_with_one_shuffle_per_iteration_and_no_python_udfs(
    scratch, first_walk
):
    ranks_df = build_weekly_graphs(
        scratch, {(2, 1): 1, (3, 1): 2, (3, 2): 1, (1, 4): 1}
    ).ranks([0])

    scaled_ranks = dict(to_sorted_tuples(ranks_df.select("user_id", "scaled")))
    assert scaled_ranks == pytest.approx(
        {1: 1.296388, 2: 0.626039, 3: 0.487822, 4: 1.589752}, abs=1e-6
    )
    shuffles = [
        plan_node
        for plan_node in first_walk["plan"].split("\n\n")
        if ") Exchange" in plan_node
    ]
    assert sum("sum#" in shuffle for shuffle in shuffles) == first_walk["rounds"] + 1
    assert (
        sum("share#" in shuffle for shuffle in shuffles) == 1
    ), "the links move once, into the cache"
    assert (
        first_walk["plan"].count(") ReusedExchange") == first_walk["rounds"]
    ), "no round is computed twice"
    assert not any(
        keyword in first_walk["plan"]
        for keyword in ("Python", "Arrow", "Window", "Sort")
    )


def test_ranks_are_accurate_with_large_edge_weights_and_closed_cycles(scratch):
    edges = {(user, 0): 10**9 for user in range(1, 500)} | {
        (user, user + 1): 1 for user in range(1, 500)
    }
    for first_node, length in [(1000, 1), (2000, 2), (3000, 4), (4000, 7)]:
        edges |= {
            (first_node + i, first_node + (i + 1) % length): 1 for i in range(length)
        } | {(0, first_node): 1}

    ranks = build_weekly_graphs(scratch, edges).ranks([0]).collect()

    assert all(row.converged for row in ranks)
    assert {row.user_id: row.pagerank for row in ranks} == pytest.approx(
        brute_force.pagerank(edges), rel=1e-7
    )


def test_results_are_independent_of_task_count(odd_tables, odd_site, scratch):
    many_tasks_settings = replace(DEFAULTS, pagerank=PageRankSettings(task_links=400))
    links_df, weeks = odd_tables.kept("links").filter("tag IN ('c', 'c#')"), [
        20,
        40,
        52,
    ]
    assert (
        sum(links_df.filter(col("since") <= week).count() for week in weeks) > 2 * 400
    )

    many_tasks_df, few_tasks_df = (
        WeeklyGraphs(links_df, settings, scratch).ranks(weeks)
        for settings in (many_tasks_settings, DEFAULTS)
    )

    assert to_sorted_tuples(many_tasks_df) == to_sorted_tuples(few_tasks_df)
    history = {
        (row["tag"], row["week"], row["user_id"]): row["pagerank"]
        for row in odd_site.rows("pagerank_history")
    }
    expected = {
        node: rank
        for node, rank in history.items()
        if node[0] in ("c", "c#") and node[1] in weeks
    }
    assert {row[:3]: row.pagerank for row in many_tasks_df.collect()} == pytest.approx(
        expected, rel=1e-7
    )


def test_hot_key_links_are_spread_across_partitions(scratch, first_walk):
    edges = {(0, user): 1 for user in range(1, 1001)} | {
        (user, 0): 1 for user in range(1, 1001)
    }
    ranks_df = build_weekly_graphs(scratch, edges, task_links=250).ranks([0])
    assert max(first_walk["links"]) < 0.25 * sum(first_walk["links"])
    assert dict(
        to_sorted_tuples(ranks_df.select("user_id", "pagerank"))
    ) == pytest.approx(brute_force.pagerank(edges), rel=1e-7)


def test_large_contest_matches_pairwise_ranks_and_iterations_with_fewer_links(
    scratch, first_walk
):
    rng = random.Random(1)
    ranks = list(accumulate((rng.random() < 0.8 for _ in range(299)), initial=1))
    contests = [
        *CONTESTS,
        {
            "rank_id": rng.choices(range(250), k=300),
            "rank": ranks,
            "tags": ["big"],
            "asked": day(1),
        },
    ]
    edges = count_cumulative_edges("big", 3, contests)

    actual = graphs(scratch, contests).solve({"big": [3]}, carried=True).collect()

    _, expected, iterations = brute_force.loose_pagerank(edges, {})
    assert {row.user_id: row.pagerank for row in actual} == pytest.approx(
        expected, rel=1e-12
    )
    assert {row.rounds for row in actual} == {iterations}
    assert sum(first_walk["links"]) < len(edges) / 6


def test_warm_start_ranks_are_unaffected_by_relays_task_count_and_executor_loss(
    spark, scratch, monkeypatch
):
    def checkpoint_with_executor_loss(
        scratch_dir, df, purpose, original_keep=Scratch.keep
    ):
        checkpointed_df = original_keep(scratch_dir, df, purpose)
        simulate_executor_loss(spark)
        return checkpointed_df

    def compute_warm_start_ranks(**overrides):
        return graphs(scratch, damping=FAST_CONVERGENCE_DAMPING, **overrides).ranks(
            [1, 2], carried=True
        )

    per_week_df = compute_warm_start_ranks(chunk_links=1)
    few_tasks_df = compute_warm_start_ranks(crowd_entries=2)
    monkeypatch.setattr(Scratch, "keep", checkpoint_with_executor_loss)
    assert to_sorted_tuples(
        compute_warm_start_ranks(crowd_entries=2, task_links=16)
    ) == to_sorted_tuples(few_tasks_df)
    assert_tables_equal(few_tasks_df, per_week_df, absolute=0, relative=1e-12)


def test_iterations_are_independent_of_cluster_size_and_other_weeks(
    scratch, monkeypatch
):
    weekly_graphs = graphs(scratch)
    single_week_df = weekly_graphs.ranks([3])
    monkeypatch.setattr("greenhorn.operators.pagerank.solver.cores", lambda spark: 3)
    monkeypatch.setattr("greenhorn.operators.pagerank.solver.MIN_TASK_LINKS", 1)
    assert_tables_equal(
        weekly_graphs.ranks(range(9)).filter("week = 3"),
        single_week_df,
        absolute=0,
        relative=0,
    )


@pytest.mark.parametrize(
    "carried, division",
    [(False, FEW_TASKS), (True, {"crowd_entries": 2, "task_links": 40})],
    ids=["fixed point", "carried, with relays and busy users"],
)
def test_bundled_weeks_produce_identical_ranks_with_fewer_link_rows(
    scratch, monkeypatch, first_walk, carried, division
):
    weekly_graphs = graphs(scratch, damping=FAST_CONVERGENCE_DAMPING, **division)
    unbundled_df = weekly_graphs.ranks([1, 2, 3], carried=carried)
    unbundled_link_count = sum(first_walk["links"])
    first_walk.clear()
    monkeypatch.setattr("greenhorn.operators.pagerank.solver.LANE_LINKS", 1)
    # With two lanes for three weeks, one bundle contains graphs from both tags.
    monkeypatch.setattr(
        "greenhorn.operators.pagerank.solver.MAX_LANES", 2 if carried else 3
    )

    assert to_sorted_tuples(
        weekly_graphs.ranks([1, 2, 3], carried=carried)
    ) == to_sorted_tuples(unbundled_df)
    assert sum(first_walk["links"]) < 0.75 * unbundled_link_count


def test_chunk_is_initialized_from_last_week_of_previous_chunk(scratch):
    actual = graphs(scratch, chunk_links=22).solve({"big": range(5)}).collect()

    rows_by_week = {
        week: {row.user_id: row for row in actual if row.week == week}
        for week in range(1, 5)
    }
    for week, rows_by_user in rows_by_week.items():
        expected = brute_force.pagerank(count_cumulative_edges("big", week))
        assert {
            user: row.pagerank for user, row in rows_by_user.items()
        } == pytest.approx(expected, rel=1e-7)
    initial_ranks, *_ = brute_force.loose_pagerank(
        count_cumulative_edges("big", 3),
        brute_force.pagerank(count_cumulative_edges("big", 2)),
    )
    assert all(row.is_new for row in rows_by_week[2].values())
    assert {
        user: row.start_value for user, row in rows_by_week[3].items()
    } == pytest.approx(initial_ranks)
    assert {row.rounds for row in rows_by_week[4].values()} == {1}


@pytest.mark.parametrize(
    "division", [FEW_TASKS, MANY_TASKS], ids=["few tasks", "many tasks"]
)
def test_non_convergence_is_logged_and_falls_back_to_previous_ranks(
    spark, scratch, caplog, division
):
    previous_df = spark.createDataFrame(
        [("big", 1, 0.75), ("big", 2, 0.25)],
        "tag string, user_id bigint, pagerank double",
    )

    ranks_df = graphs(scratch, max_rounds=2, **division).ranks(
        [3], start=previous_df, carried=True
    )

    assert (
        "did not settle within 2 rounds for big in week 3, small in week 3"
        in caplog.text
    )
    columns = [
        "user_id",
        "is_new",
        "start_value",
        "pagerank",
        "scaled",
        "rounds",
        "converged",
    ]
    assert to_sorted_tuples(ranks_df.filter("tag = 'big'").select(columns)) == [
        pytest.approx((1, False, 0.45, 0.75, 4.5, 2, False)),
        pytest.approx((2, False, 0.15, 0.25, 1.5, 2, False)),
        *(
            pytest.approx((user, True, 0.1, 0.0, 0.0, 2, False))
            for user in (3, 4, 5, 8)
        ),
    ]


def test_standings_use_and_solve_only_the_evaluation_week(spark, scratch, monkeypatch):
    cases = {
        "before the graph": (1, 6),
        "in it": (2, 20),
        "not yet a node": (8, 20),
        "last week unfinished": (3, 371),
    }
    rows = [("big", user, day(offset).date()) for user, offset in cases.values()]
    solved_graphs = []

    def spy_chunk(spark, chunk, rule):
        solved_graphs.extend((graph.tag, graph.week) for graph in chunk)
        return Chunk(spark, chunk, rule)

    monkeypatch.setattr("greenhorn.operators.pagerank.ranks.Chunk", spy_chunk)
    standings_df = graphs(scratch).standings(
        spark.createDataFrame(rows, "tag string, user_id bigint, judge_date date")
    )

    week_two_rank = 5 * brute_force.pagerank(count_cumulative_edges("big", 2))[2]
    assert dict(
        to_sorted_tuples(standings_df.select("user_id", "pagerank"))
    ) == pytest.approx({1: 0, 2: week_two_rank, 8: 0, 3: 0})
    assert solved_graphs == [("big", 2)]


def test_packed_graphs_are_solved_without_per_iteration_shuffles_or_checkpoints(
    scratch, first_walk
):
    actual = graphs(scratch, crowd_entries=2).ranks(range(9)).collect()

    expected = {
        (tag, week, user): rank
        for tag in ("big", "small")
        for week in range(1, 9)
        for user, rank in brute_force.pagerank(
            count_cumulative_edges(tag, week)
        ).items()
    }
    assert len(actual) == len(expected)
    assert {row[:3]: row.pagerank for row in actual} == pytest.approx(
        expected, rel=1e-7
    )
    assert not first_walk


def test_oversized_graphs_use_distributed_solver_with_identical_ranks(
    scratch, first_walk
):
    packed_df = graphs(scratch, damping=FAST_CONVERGENCE_DAMPING).ranks(range(9))
    assert not first_walk
    assert to_sorted_tuples(
        graphs(scratch, damping=FAST_CONVERGENCE_DAMPING, packed_links=5).ranks(
            range(9)
        )
    ) == to_sorted_tuples(packed_df)
    assert first_walk


def test_run_size_limit_counts_links_active_in_any_of_its_weeks():
    changing_graphs = [Graph("a", week, 10, False, 10 + 5 * week) for week in range(5)]
    static_graphs = [Graph("b", week, 20, False, 20) for week in range(3)]
    runs = split_into_runs(
        changing_graphs + static_graphs, held_links=20, followed_links=50
    )
    assert runs == [
        changing_graphs[:3],
        changing_graphs[3:],
        static_graphs[:2],
        static_graphs[2:],
    ]


@pytest.mark.parametrize(
    "division", [{}, {"chunk_links": 50}], ids=["one chunk", "several chunks"]
)
def test_packed_weeks_warm_start_sequentially_without_a_stage_per_iteration(
    scratch, first_walk, division
):
    actual = (
        graphs(scratch, **division).solve({"big": range(9)}, carried=True).collect()
    )

    ranks = {}
    for week in range(1, 9):
        _, ranks, iterations = brute_force.loose_pagerank(
            count_cumulative_edges("big", week), ranks
        )
        assert {
            row.user_id: row.pagerank for row in actual if row.week == week
        } == pytest.approx(ranks, rel=1e-12)
        assert {row.rounds for row in actual if row.week == week} == {iterations}
    assert not first_walk


def test_packed_warm_start_logs_non_convergence_and_keeps_previous_ranks(
    spark, scratch, caplog
):
    previous_df = spark.createDataFrame(
        [("big", 1, 0.75), ("big", 2, 0.25)],
        "tag string, user_id bigint, pagerank double",
    )

    ranks_df = graphs(scratch, max_rounds=2).solve(
        {"big": range(9)}, start=previous_df, carried=True
    )

    assert (
        f"within 2 rounds for {', '.join(f'big in week {week}' for week in range(1, 9))}"
        in caplog.text
    )
    rank_counts_df = (
        ranks_df.filter("pagerank > 0")
        .groupBy("user_id", "pagerank", "converged")
        .count()
    )
    assert to_sorted_tuples(rank_counts_df) == [
        (1, 0.75, False, 8),
        (2, 0.25, False, 8),
    ]


@pytest.mark.parametrize("carried", [False, True])
def test_stores_only_requested_nodes_and_last_week_with_identical_ranks(
    spark, scratch, carried
):
    nodes = [
        ("big", 2, 3),
        ("big", 2, 3),
        ("big", 2, 8),
        ("big", 5, 8),
        ("big", 5, None),
        ("small", 4, 5),
    ]
    requested_df = spark.createDataFrame(
        nodes, "tag string, week bigint, user_id bigint"
    )
    weekly_graphs = graphs(scratch)
    weeks_by_tag = {"big": range(9)}

    actual = to_sorted_tuples(
        weekly_graphs.solve(weeks_by_tag, carried=carried, wanted=requested_df)
    )

    assert actual == [
        row
        for row in to_sorted_tuples(weekly_graphs.solve(weeks_by_tag, carried=carried))
        if row[:3] in nodes or row[1] == 8
    ]
    assert len(actual) == 2 + 6


def test_non_convergence_is_logged_when_no_nodes_are_requested(spark, scratch, caplog):
    empty_df = spark.createDataFrame([], "tag string, week bigint, user_id bigint")
    graphs(scratch, max_rounds=2).solve({"big": range(9)}, wanted=empty_df)
    assert (
        f"within 2 rounds for {', '.join(f'big in week {week}' for week in range(1, 9))}"
        in caplog.text
    )

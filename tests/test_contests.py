"""Test per-question answer ranking and the graph edges derived from the ranks."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, struct

from greenhorn.operators import contests, defeats, graph
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from tests.compare import assert_tables_equal, to_sorted_tuples
from tests.sites import SiteBuilder, create_contests_df, day


def test_ranks_and_edges_match_hand_computed_example(tables_of):
    site = SiteBuilder(t=1)
    users = [site.user() for _ in range(5)]
    question_id = site.question("t", day(0.5), asker=users[4])
    answer_ids = []
    for user, score, posted in [
        (1, 5, 1.9),
        (2, 2, 1.8),
        (3, 2, 1.1),
        (4, 2, 2.0),
        (1, 0, 3.0),
    ]:
        answer_ids.append(site.answer(question_id, user, day(posted)))
        site.vote(answer_ids[-1], day(0), times=score)
    site.vote(answer_ids[-1], day(122), times=9)
    site.answer(question_id, None)
    site.answer(question_id, site.user(day(2)), day(1.99))
    site.accept(question_id, answer_ids[1])
    tables = tables_of(site).keep("question_contests")

    assert to_sorted_tuples(tables.question_contests) == [
        (question_id, day(0.5), ["t"], [1, 2, 3, 4, 1], [1, 2, 2, 3, 4], 5, 2)
    ]
    pairs = [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (3, 1), (4, 1), (4, 2), (4, 3)]
    assert to_sorted_tuples(tables.contest_edges) == [
        ("t", 0, src, tar, 1) for src, tar in pairs
    ]


def test_classifies_accepted_answer_outcomes(tables_of):
    site = SiteBuilder()
    other_question_id = site.question(None, asker=7)
    acceptances = [
        (7, -1),
        *(
            (asker, site.answer(other_question_id, author))
            for asker, author in [(7, None), (7, 7), (None, 0)]
        ),
    ]
    for asker, answer_id in [*acceptances, (None, site.answer(other_question_id, 8))]:
        site.accept(site.question(None, asker=asker), answer_id)
    corpus = tables_of(site).corpus

    outcomes_df = contests.with_acceptance(corpus.questions, corpus.answers).orderBy(
        "id"
    )

    assert [
        (row.outcome, row.asker_id, row.accept_id) for row in outcomes_df.collect()
    ] == [
        ("none", 7, None),
        ("missing", 7, None),
        ("no_author", 7, None),
        ("self", 7, None),
        ("self", 0, None),
        ("other", 0, 8),
    ]


def test_exploded_contests_match_ranked_entries(odd_tables):
    exploded_df = contests.explode_entries(odd_tables.question_contests)
    assert_tables_equal(
        contests.with_rank(odd_tables.scored_entries).select(exploded_df.columns),
        exploded_df,
    )


def defeats_from_one_row(spark, users, ranks, **options):
    entries_df = contests.explode_entries(
        create_contests_df(spark, {"rank_id": users, "rank": ranks})
    )
    return defeats.build_pairwise_defeats(entries_df, col("rank"), **options)


def defeats_from_entries(spark, users, ranks, **options):
    entries = [
        (0, ["t"], user, -(rank // 2), day(rank % 2).date())
        for user, rank in zip(users, ranks)
    ]
    schema = "question_id bigint, tags array<string>, user_id bigint, score bigint, posted date"
    return defeats.build_pairwise_defeats(
        spark.createDataFrame(entries, schema), struct(*contests.standing()), **options
    )


@pytest.mark.parametrize("block_places", [1, 7, 256])
@pytest.mark.parametrize("find_defeats", [defeats_from_one_row, defeats_from_entries])
def test_counts_each_pair_once_regardless_of_block_size(
    spark, find_defeats, block_places
):
    rng = random.Random(5)
    users = rng.choices(range(25), k=150)
    ranks = sorted(rng.choices(range(1, 12), k=150))
    entries = list(zip(users, ranks))
    expected = Counter(
        (src, tar)
        for src, src_rank in entries
        for tar, tar_rank in entries
        if tar_rank < src_rank
    )

    defeats_df = find_defeats(spark, users, ranks, block_places=block_places)

    assert {
        (src, tar): weight
        for src, tar, weight in to_sorted_tuples(
            defeats_df.groupBy("src", "tar").sum("weight")
        )
    } == expected


@pytest.mark.parametrize("find_defeats", [defeats_from_one_row, defeats_from_entries])
def test_duplicate_entries_are_aggregated_before_pairing(spark, find_defeats):
    n_copies = 100_000
    duplicates = [1] * n_copies + [2] * n_copies
    assert to_sorted_tuples(
        find_defeats(spark, users=duplicates, ranks=duplicates)
    ) == [("t", 2, 1, n_copies**2)]


@pytest.mark.parametrize("find_defeats", [defeats_from_one_row, defeats_from_entries])
def test_large_contest_pairs_are_distributed_across_partitions(spark, find_defeats):
    defeats_df = find_defeats(spark, users=list(range(2000)), ranks=list(range(2000)))
    partition_sizes = [
        count for _, count in defeats_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 1999 // 2
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_computes_edges_without_building_question_contests(spark, odd_site):
    tables = Tables.open(spark, odd_site.folder, DEFAULTS)
    assert_tables_equal(tables.contest_edges, odd_site.table("contest_edges"))
    assert "question_contests" not in vars(tables)


def test_only_complete_weeks_produce_edges(spark, tables_of):
    timestamps = [day(-0.01), day(0), day(6.99), day(7), day(370.99), day(371)]
    tables = tables_of(SiteBuilder())
    tables.use_stored(
        "question_contests",
        create_contests_df(
            spark, *({"rank_id": [1, 2], "asked": ts} for ts in timestamps)
        ),
    )
    assert to_sorted_tuples(
        graph.build_cumulative_graph(tables.contest_edges, DEFAULTS)
    ) == [
        ("t", 2, 1, 0, 0, 2),
        ("t", 2, 1, 1, 51, 3),
        ("t", 2, 1, 52, 52, 4),
    ]

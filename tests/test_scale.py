"""What large inputs and real clusters depend on: lean plans, split hot keys, and no executor-held state."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from greenhorn.operators import contests, features, quality
from greenhorn.operators.partitioning import dealt_to_tasks
from greenhorn.operators.posts import aggregate_daily_votes
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.queries.graph import pagerank_warm_start
from greenhorn.queries.ratings import rate_contests
from greenhorn.reports.standings import standing_leaders
from greenhorn.session import apply_default_conf
from greenhorn.sources.scratch import Scratch
from tests.compare import assert_tables_equal, get_query_plan, to_sorted_tuples
from tests.faults import simulate_executor_loss

# Nothing can be broadcast, and a few kilobytes count as a large partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
NUM_ROWS = 90_000


def create_range_df(spark, **columns: str) -> DataFrame:
    return spark.range(0, NUM_ROWS, 1, 16).withColumns(
        {name: expr(value) for name, value in columns.items()}
    )


def largest_task_share(rows: DataFrame, *computed: str) -> float:
    per_task = (
        rows.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), *map(F.max, computed))
        .collect()
    )
    return max(task.rows for task in per_task) / sum(task.rows for task in per_task)


def test_cutoffs_reach_the_scans_and_bodies_stay_unread(spark, sample_site):
    tables = Tables.open(spark, sample_site.folder, DEFAULTS)
    for rows, cutoffs in [
        (tables.expert_scores, ["2009-04-11", "2010-12-03"]),
        (tables.question_contests, ["2009-08-09", "2009-12-08"]),
    ]:
        plan = get_query_plan(rows)
        assert all(
            f"LessThanOrEqual(creation_date,{cutoff}T00:00)" in plan
            for cutoff in cutoffs
        )
        assert not any(
            word in plan for word in ("body", "Cartesian", "NestedLoop", "Python")
        )


def test_words_are_counted_without_a_shuffle_and_cleaned_once(odd_tables):
    plan = get_query_plan(quality.content_quality(odd_tables.corpus.answers))
    assert "Exchange" not in plan
    assert plan.count("lower(") == 1


def test_bodies_are_spread_over_the_cores_also_when_they_lie_in_one_file(
    spark, sample_site
):
    corpus = Tables.open(spark, sample_site.folder, DEFAULTS).corpus
    assert (
        largest_task_share(
            quality.select_early_answer_bodies(corpus.answers, corpus.users, DEFAULTS),
            "body",
        )
        < 0.3
    )


def test_a_post_with_a_third_of_the_votes_is_one_row_per_day_before_any_join(spark):
    votes = create_range_df(
        spark,
        post_id="if(id % 3 = 0, -1, id)",
        vote_type_id="2",
        creation_date="id % 10",
    )
    assert (
        to_sorted_tuples(
            aggregate_daily_votes(votes).where("post_id = -1").select("net")
        )
        == [(NUM_ROWS // 30,)] * 10
    )


@pytest.mark.parametrize(("bound", "is_broadcast"), [(60, True), (59, False)])
def test_accounts_are_broadcast_up_to_a_counted_bound(
    spark, odd_site, with_conf, monkeypatch, bound, is_broadcast
):
    with_conf(LARGE_SCALE_CONF)
    monkeypatch.setattr("greenhorn.sources.corpus.MAX_BROADCAST_USERS", bound)

    cohort = Tables.open(spark, odd_site.folder, DEFAULTS).cohort_answers

    assert ("Broadcast" in get_query_plan(cohort)) == is_broadcast
    assert_tables_equal(cohort, odd_site.table("cohort_answers"))


def test_an_author_with_a_third_of_the_posts_is_split_over_tasks(spark, with_conf):
    with_conf(LARGE_SCALE_CONF)
    moment = "TIMESTAMP_NTZ '2008-08-01' + make_dt_interval(0, 0, 0, id)"
    users = create_range_df(spark, creation_date=moment)
    posts = create_range_df(
        spark,
        owner_user_id="if(id % 3 = 0, 0, id)",
        creation_date=moment,
        community_owned_date="null",
        body="'a'",
    )

    per_user = features.compute_early_post_features(posts, users, DEFAULTS, "q")

    assert max(row.cnt_q for row in per_user.collect()) == NUM_ROWS // 3
    assert "skew=true" in get_query_plan(per_user)
    assert (
        largest_task_share(quality.select_early_answer_bodies(posts, users, DEFAULTS))
        < 0.05
    )


def test_a_question_with_a_third_of_the_answers_is_ranked_by_many_tasks_even_if_all_tie(
    spark, with_conf
):
    with_conf(LARGE_SCALE_CONF)
    scored = create_range_df(
        spark,
        question_id="if(id % 3 = 0, -1, id div 4)",
        answer_id="id * 100",
        score="0",
        posted="0",
    )

    ranked = contests.with_rank(scored)

    assert largest_task_share(ranked, "entry_index") < 0.1
    misplaced = "question_id = -1 AND (entry_index != id div 3 OR rank != 1 OR entries != 30000)"
    assert ranked.where(misplaced).count() == 0


def test_leaders_are_cut_down_before_the_shuffle(spark):
    standings = create_range_df(
        spark,
        tag="string(id % 2)",
        user_id="id",
        scaled="id / 2",
        mu="id / 3",
        sigma="1",
    )
    assert "row_number(), 10, Partial" in get_query_plan(
        standing_leaders(standings, standings)
    )


@pytest.mark.parametrize("parts", [{"a": 1, "b": 1}, {"a": 2}])
def test_few_long_groups_never_share_a_task(spark, parts):
    rows = spark.createDataFrame(
        [(tag, part) for tag in parts for part in range(parts[tag])],
        "tag string, part int",
    )

    def task_of(group):
        return group.head(1).assign(task=TaskContext.get().partitionId())[["task"]]

    groups = dealt_to_tasks(rows, "part", parts).groupBy("task", "tag", "part")
    assert to_sorted_tuples(groups.applyInPandas(task_of, "task int")) == [(0,), (1,)]


def test_tuning_leaves_the_owners_choices_alone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    conf = apply_default_conf(session).conf

    assert conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    assert conf.get("spark.sql.shuffle.partitions") == "4"
    assert conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


@pytest.mark.parametrize("query", [pagerank_warm_start, rate_contests])
def test_iterated_results_survive_the_loss_of_all_executors_after_every_stage(
    spark, odd_site, monkeypatch, query
):
    def keep_then_lose_executors(scratch, rows, purpose, keep=Scratch.keep):
        kept = keep(scratch, rows, purpose)
        simulate_executor_loss(spark)
        return kept

    monkeypatch.setattr(Scratch, "keep", keep_then_lose_executors)
    assert_tables_equal(
        query(spark, odd_site.folder), odd_site.table(query.__name__), absolute=1e-6
    )

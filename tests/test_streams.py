"""Tests for streaming jobs: recovery from mid-batch failures and handling of out-of-order input."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from greenhorn import SkillSettings
from greenhorn.operators import contests
from greenhorn.operators.contests import explode_entries
from greenhorn.operators.skill.ratings import starting_ratings
from greenhorn.plans import upkeep
from greenhorn.queries import DEFAULTS
from greenhorn.queries.streams import stream_late_contests
from greenhorn.sources.schemas import CONTEST_EDGES, EXPERT_SCORES, VOTES, TableError
from greenhorn.streaming.backfill import (
    in_any_order,
    assign_deliveries_by_date,
    assign_deliveries_by_week,
)
from greenhorn.streaming.job import StreamJob
from greenhorn.streaming.posts import EarlyActivityStream, TagSimilarityStream
from greenhorn.streaming.votes import (
    ContestScoresStream,
    ExpertScoresStream,
    QuestionContestsStream,
)
from greenhorn.streaming.weekly import (
    PageRankStream,
    RatingsStream,
    GracePeriodStandingsStream,
    WeeklyEdgesStream,
)
from tests import brute_force
from tests.compare import assert_tables_equal, to_sorted_tuples
from tests.faults import stopping_before_file
from tests.sites import UP, SiteBuilder, create_contests_df, day


class StreamingJobHarness:
    """Manage a streaming job's directories, creating a new job instance per run to simulate a process restart."""

    def __init__(self, kind: type[StreamJob], tables, base_dir):
        self.kind = kind
        self.tables = tables
        self.folder = base_dir
        self.streams = self.job().read_inbox(str(base_dir / "inbox"))

    def job(self) -> StreamJob:
        return self.kind(self.tables, str(self.folder / "job"))

    def deliver(self, *inputs) -> StreamJob:
        for table, df in zip(self.kind.inputs, inputs):
            df.select(table.columns).write.mode("append").parquet(
                str(self.folder / "inbox" / table.name)
            )
        job = self.job()
        job.catch_up(*self.streams)
        return job

    def finish(self):
        job = self.deliver()
        job.finish(*self.streams)
        return job.result()


def split_into_two_batches(tables, table):
    if table.name == "question_contests":
        return assign_deliveries_by_date(tables.question_contests, DEFAULTS, 2)
    if table.name == "contest_edges":
        return assign_deliveries_by_week(tables.contest_edges, DEFAULTS, 2)
    return in_any_order(getattr(tables.corpus, table.name.partition("_")[2]), 2)


@pytest.mark.parametrize(
    ("kind", "expected", "marker"),
    [
        (EarlyActivityStream, "stream_early_activity", "early_activity/_finished/0"),
        (TagSimilarityStream, "stream_tag_similarity", "tag_similarity/_finished/0"),
        (ExpertScoresStream, "stream_expert_scores", "expert_scores/_finished/0"),
        (ContestScoresStream, "stream_contest_scores", "contest_scores/_finished/0"),
        (
            QuestionContestsStream,
            "stream_question_contests",
            "contest_scores/_finished/0",
        ),
        (ContestScoresStream, "stream_contest_scores", "waiting_votes/_finished/0"),
        (WeeklyEdgesStream, "stream_weekly_edges", "open_rows/_finished/0"),
        (PageRankStream, "stream_pagerank", "graph/_finished/26"),
        (RatingsStream, "stream_ratings", "ratings/_finished/27"),
    ],
)
def test_retried_batch_is_applied_exactly_once(
    odd_tables, odd_site, tmp_path, kind, expected, marker
):
    harness = StreamingJobHarness(kind, odd_tables, tmp_path)
    input_dfs = [split_into_two_batches(odd_tables, table) for table in kind.inputs]

    with stopping_before_file(marker):
        harness.deliver(*(df.filter("delivery = 0") for df in input_dfs))
    harness.deliver()
    # Simulate a second failure: all tables are written, but Spark has not committed the batch.
    for commit_file in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    harness.deliver(*(df.filter("delivery = 1") for df in input_dfs))

    assert_tables_equal(harness.finish(), odd_site.table(expected), absolute=1e-6)


def test_tag_pairs_are_added_and_removed_as_similarity_crosses_threshold(
    spark, tables_of, tmp_path
):
    harness = StreamingJobHarness(
        TagSimilarityStream, tables_of(SiteBuilder(a=30_000, b=20_000)), tmp_path
    )

    def deliver_and_get_weights(*tag_strings: str) -> list[tuple]:
        job = harness.deliver(
            spark.createDataFrame([(tags,) for tags in tag_strings], "tags string")
        )
        return to_sorted_tuples(
            job.result().filter("source = 'b' AND target = 'a'").select("weight")
        )

    assert deliver_and_get_weights("a|b", "b") == [(0.5,)]
    assert deliver_and_get_weights("b", "b", "b") == []
    assert deliver_and_get_weights("b|a") == [(0.333,)]


def test_weekly_edges_are_emitted_when_later_week_arrives(spark, odd_tables, tmp_path):
    harness = StreamingJobHarness(WeeklyEdgesStream, odd_tables, tmp_path)

    def deliver_and_get_edges(*batch: dict) -> list[tuple]:
        return to_sorted_tuples(
            harness.deliver(create_contests_df(spark, *batch))
            .result()
            .select("week", "weight")
        )

    assert deliver_and_get_edges({"rank_id": [1, 2], "asked": day(6)}) == []
    assert deliver_and_get_edges({"rank_id": [1, 2], "asked": day(0)}) == []
    assert deliver_and_get_edges({"rank_id": [3], "asked": day(15)}) == [(0, 2)]
    assert deliver_and_get_edges(
        {"rank_id": [1, 2], "asked": day(3)}, {"rank_id": [1, 2], "asked": day(14)}
    ) == [(0, 2)]
    assert deliver_and_get_edges({"rank_id": [1, 2], "asked": day(372)}) == [
        (0, 2),
        (2, 1),
    ]

    assert harness.finish().count() == 2
    assert harness.job().open_rows().isEmpty()
    assert to_sorted_tuples(harness.job().late_rows().select("week", "weeks_late")) == [
        (0, 2)
    ]


def test_out_weights_are_computed_once_per_complete_week_and_late_edges_are_reported(
    spark, tables_of, tmp_path, caplog, monkeypatch
):
    def spy_out_weights(links, original=upkeep.out_weights):
        calls.append(to_sorted_tuples(links.select("since", "src", "tar")))
        return original(links)

    monkeypatch.setattr(upkeep, "out_weights", spy_out_weights)
    monkeypatch.delattr("greenhorn.operators.pagerank.ranks.out_weights")
    tables, calls = tables_of(SiteBuilder()), []
    evaluated_in_week_3 = [(user, "t", day(22 - 120), 0) for user in (1, 2, 3)]
    tables.use_stored(
        "expert_scores", spark.createDataFrame(evaluated_in_week_3, EXPERT_SCORES.ddl)
    )
    harness = StreamingJobHarness(PageRankStream, tables, tmp_path)

    for edges in [[(3, 2, 1)], [(3, 3, 1), (3, 3, 2), (4, 1, 3)], [(3, 1, 2)]]:
        harness.deliver(
            spark.createDataFrame(
                [("t", *edge, 1) for edge in edges], CONTEST_EDGES.ddl
            )
        )

    standings = dict(to_sorted_tuples(harness.finish().select("user_id", "pagerank")))
    assert standings == pytest.approx({1: 1.5626, 2: 0.8447, 3: 0.5927}, abs=1e-4)
    assert [links for links in calls if links] == [
        [(3, 2, 1), (3, 3, 1), (3, 3, 2)],
        [(4, 1, 3)],
    ]
    assert to_sorted_tuples(harness.job().late_rows()) == [("t", 3, 1, 2, 1, 1)]
    assert "1 rows of batch 2 are for closed weeks" in caplog.text


def test_only_votes_for_unknown_posts_are_buffered(spark, tables_of, tmp_path):
    site = SiteBuilder()
    question = site.question("t")
    harness = StreamingJobHarness(ContestScoresStream, tables_of(site), tmp_path)

    def deliver_and_get_pending(
        voted_ids: list[int], answer_ids: list[int]
    ) -> list[tuple]:
        votes = spark.createDataFrame(
            [(post_id, UP, day(1)) for post_id in voted_ids], VOTES.ddl
        )
        answers = spark.createDataFrame(
            [(post_id, question) for post_id in answer_ids],
            "id bigint, parent_id bigint",
        )
        return to_sorted_tuples(
            harness.deliver(votes, answers).waiting_votes().select("post_id", "net")
        )

    assert deliver_and_get_pending(voted_ids=[1, 2, 3, question], answer_ids=[1]) == [
        (2, 1),
        (3, 1),
    ]
    assert deliver_and_get_pending(voted_ids=[2, 3], answer_ids=[2, question]) == [
        (3, 2)
    ]
    assert to_sorted_tuples(harness.job().result().select("id", "score")) == [
        (1, 1),
        (2, 2),
        (question, 1),
    ]


def test_single_vote_batch_reranks_only_affected_contest(
    spark, tables_of, tmp_path, monkeypatch
):
    site = SiteBuilder(t=1)
    users = site.user(), site.user()
    answers = [
        site.answer(question, user)
        for question in [site.question("t") for _ in range(3)]
        for user in users
    ]
    harness = StreamingJobHarness(QuestionContestsStream, tables_of(site), tmp_path)
    ranked_ids = []

    def spy_question_contests(scored, questions, original=contests.question_contests):
        ranked_ids.extend(to_sorted_tuples(scored.select("answer_id")))
        return original(scored, questions)

    monkeypatch.setattr(contests, "question_contests", spy_question_contests)
    job = harness.deliver(spark.createDataFrame([(answers[3], UP, day(1))], VOTES.ddl))

    assert ranked_ids == [(answers[2],), (answers[3],)]
    assert [
        row[1:]
        for row in to_sorted_tuples(job.result().select("id", "rank_id", "rank"))
    ] == [
        ([1, 2], [1, 1]),
        ([2, 1], [1, 2]),
        ([1, 2], [1, 1]),
    ]


def test_late_contest_is_quarantined_without_changing_published_ratings(
    spark, tables_of, tmp_path
):
    on_time_df = create_contests_df(
        spark,
        {"rank_id": [1, 2], "asked": day(1)},
        {"rank_id": [1, 2], "asked": day(22)},
    )
    tables = tables_of(SiteBuilder())
    tables.use_stored(
        "starting_ratings",
        starting_ratings(explode_entries(on_time_df), DEFAULTS.skill),
    )
    harness = StreamingJobHarness(RatingsStream, tables, tmp_path)
    published = to_sorted_tuples(harness.deliver(on_time_df).result())

    job = harness.deliver(
        create_contests_df(spark, {"rank_id": [2, 1], "asked": day(2)})
    )

    assert {week for _, _, week, *_ in published} == {0}
    assert to_sorted_tuples(job.result()) == published
    assert to_sorted_tuples(
        job.late_rows().select("rank_id", "week", "weeks_late")
    ) == [([2, 1], 0, 3)]


@pytest.mark.parametrize(
    ("row_order", "deliveries"),
    [(1, 1), (-1, 40)],
    ids=["one batch", "reversed, in several"],
)
def test_contest_is_late_if_first_arrival_misses_one_day_grace_period(
    spark, tmp_path, row_order, deliveries
):
    site = SiteBuilder(t=1)
    users = site.user(), site.user()
    for asked_day, arrival_days in [
        (0, [7.999, 40]),
        (1, [8]),
        (8, []),
        (9, [900, 800]),
        (15, [13]),
        (22, [29]),
        (372, [999]),
    ]:
        question = site.question("t", day(asked_day))
        for user in users:
            site.answer(question, user, day(asked_day + user))
        for arrival_day in arrival_days:
            site.deliver(question, day(arrival_day))
    site.rows = {table: rows[::row_order] for table, rows in site.rows.items()}

    actual = stream_late_contests(spark, site.write(tmp_path), deliveries=deliveries)

    assert actual.columns[2:6] == [
        "contests",
        "late_contests",
        "late_entries",
        "max_weeks_late",
    ]
    assert actual.columns[6:] == ["published_ratings", "published_edges", "mean_mu"]
    assert to_sorted_tuples(actual) == [
        ("t", 0, 2, 1, 2, 1, 2, 1, pytest.approx(25)),
        ("t", 1, 2, 1, 2, 113, 2, 1, pytest.approx(25)),
        ("t", 2, 1, 0, 0, 0, 2, 1, pytest.approx(25)),
        ("t", 3, 1, 1, 2, 1, 0, 0, None),
    ]


def test_week_is_published_once_after_failure_between_edge_and_rating_writes(
    spark, tables_of, tmp_path
):
    contests = create_contests_df(
        spark,
        *({"rank_id": [1, 2], "asked": day(asked_day)} for asked_day in (0, 6, 9)),
    )
    tables = tables_of(SiteBuilder())
    tables.use_stored(
        "starting_ratings", starting_ratings(explode_entries(contests), DEFAULTS.skill)
    )
    harness = StreamingJobHarness(GracePeriodStandingsStream, tables, tmp_path)

    with stopping_before_file("rating_history/_finished/1"):
        harness.deliver(
            contests.selectExpr("*", "creation_date + INTERVAL 2 DAYS AS arrival_date")
        )
    job = harness.deliver()

    assert to_sorted_tuples(job.edges().select("week", "weight")) == [(0, 1)]
    assert to_sorted_tuples(job.result().select("week", "user_id")) == [(0, 1), (0, 2)]
    assert (
        to_sorted_tuples(job.late_rows().select("id")),
        to_sorted_tuples(job.open_rows().select("id")),
    ) == ([(1,)], [(2,)])


def test_single_week_of_skewed_tag_is_rated_across_tasks(
    spark, tables_of, tmp_path, rating_tasks
):
    rng = random.Random(1)
    skewed_rows = [
        {"rank_id": rng.sample(range(1, 80), 2), "tags": ["big"], "asked": day(n / 200)}
        for n in range(1100)
    ]
    contests = create_contests_df(
        spark, *skewed_rows, {"rank_id": [1, 2], "tags": ["small"]}
    )
    tables = tables_of(SiteBuilder())
    tables.use_stored(
        "starting_ratings", starting_ratings(explode_entries(contests), DEFAULTS.skill)
    )
    harness = StreamingJobHarness(RatingsStream, tables, tmp_path)
    harness.deliver(contests)

    actual = {row[:3]: row[3:5] for row in harness.finish().collect()}

    assert rating_tasks == {"big": 3, "small": 1}
    contest_rows = [
        row.asDict() | {"tag": row.tags[0], "week": 0} for row in contests.collect()
    ]
    assert actual == {
        key: pytest.approx(rating, abs=1e-6)
        for key, rating in brute_force.rating_history(contest_rows).items()
    }


def test_job_rejects_restart_with_incompatible_settings(tables_of, tmp_path):
    EarlyActivityStream(tables_of(SiteBuilder()), str(tmp_path))
    EarlyActivityStream(
        tables_of(
            SiteBuilder(), replace(DEFAULTS, skill=SkillSettings(slice_entries=10))
        ),
        str(tmp_path),
    )
    with pytest.raises(TableError, match="begun with other settings"):
        EarlyActivityStream(
            tables_of(SiteBuilder(), replace(DEFAULTS, period_days=30)), str(tmp_path)
        )

"""Streaming jobs, each backfilled from historical data in several batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.settings import Settings
from greenhorn.sources.schemas import ARRIVALS
from greenhorn.sources.scratch import Scratch
from greenhorn.streaming.backfill import (
    backfill,
    in_any_order,
    assign_deliveries_by_date,
    assign_deliveries_by_arrival,
    assign_deliveries_by_week,
)
from greenhorn.streaming.job import StreamJob
from greenhorn.streaming.posts import (
    ContentQualityStream,
    EarlyActivityStream,
    TagSimilarityStream,
)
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


def _create_backfilled_job[Job: StreamJob](
    job_cls: type[Job], tables: Tables, *history_dfs: DataFrame
) -> Job:
    """Create a job, backfill it from ``history_dfs``, and close its last weekly window."""
    job = job_cls(tables, Scratch(tables.spark).folder("stream"))
    with Scratch(tables.spark) as scratch:
        input_dir = scratch.folder("inbox")
        backfill(job, input_dir, *history_dfs)
        job.finish(*job.read_inbox(input_dir))
    return job


def _get_backfill_result(
    job_cls: type[StreamJob], tables: Tables, *history_dfs: DataFrame
) -> DataFrame:
    """Backfill a job and return its output. The intermediate tables are deleted, as the output does not read them."""
    with tables.scratch:
        return _create_backfilled_job(job_cls, tables, *history_dfs).result()


def stream_content_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute text metrics for early answers as they stream in."""
    tables = Tables.open(spark, data_dir, settings)
    return _get_backfill_result(
        ContentQualityStream, tables, in_any_order(tables.corpus.answers)
    )


def stream_early_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each user's early activity features from the question and comment streams."""
    tables = Tables.open(spark, data_dir, settings)
    history_dfs = map(in_any_order, (tables.corpus.questions, tables.corpus.comments))
    return _get_backfill_result(EarlyActivityStream, tables, *history_dfs)


def stream_tag_similarity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update the tag similarity table from the question stream."""
    tables = Tables.open(spark, data_dir, settings)
    return _get_backfill_result(
        TagSimilarityStream, tables, in_any_order(tables.corpus.questions)
    )


def stream_expert_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each user's score and expert flag per top tag from the vote stream."""
    tables = Tables.open(spark, data_dir, settings)
    return _get_backfill_result(
        ExpertScoresStream, tables, in_any_order(tables.corpus.votes)
    )


def stream_contest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the vote and answer streams to incrementally update each answer's contest score."""
    tables = Tables.open(spark, data_dir, settings)
    history_dfs = map(in_any_order, (tables.corpus.votes, tables.corpus.answers))
    return _get_backfill_result(ContestScoresStream, tables, *history_dfs)


def stream_question_contests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update the stored contests by re-ranking a question's answers when they receive votes."""
    tables = Tables.open(spark, data_dir, settings)
    return _get_backfill_result(
        QuestionContestsStream, tables, in_any_order(tables.corpus.votes)
    )


def stream_weekly_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate a stream of finished contests into edge counts, emitted once as each weekly window closes."""
    tables = Tables.open(spark, data_dir, settings)
    return _get_backfill_result(
        WeeklyEdgesStream,
        tables,
        assign_deliveries_by_date(tables.question_contests, settings),
    )


def stream_pagerank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each tag's graph from streamed weekly edges and snapshot users' PageRank as their evaluation week ends."""
    tables = Tables.open(spark, data_dir, settings)
    return _get_backfill_result(
        PageRankStream,
        tables,
        assign_deliveries_by_week(tables.contest_edges, settings),
    )


def stream_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update skill ratings from a stream of finished contests and emit them as each weekly window closes."""
    tables = Tables.open(spark, data_dir, settings).keep("question_contests")
    return _get_backfill_result(
        RatingsStream,
        tables,
        assign_deliveries_by_date(tables.question_contests, settings),
    )


def stream_late_contests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    deliveries: int = 3,
) -> DataFrame:
    """Publish weekly edges and ratings from contests in arrival order, and count those that missed the grace period.

    Arrival times come from the ``question_arrivals`` table. Returns one row per tag and complete week with
    contests: ``contests``, the excluded ``late_contests`` and their ``late_entries``, ``max_weeks_late``, and
    metrics for the output published without the late data: ``published_ratings``, ``published_edges`` and the
    ratings' ``mean_mu``. The result does not depend on the number of input batches (``deliveries``).
    """
    tables = Tables.open(spark, data_dir, settings).keep("question_contests")
    batched_contests = assign_deliveries_by_arrival(
        tables.question_contests, tables.corpus.read(ARRIVALS), settings, deliveries
    )
    return _create_backfilled_job(
        GracePeriodStandingsStream, tables, batched_contests
    ).lateness(tables.question_contests)

"""Early answer scores and labels, computed from the votes users receive after signup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from greenhorn.functions.dates import judge_date, week_index
from greenhorn.operators.posts import (
    filter_created_by_cutoff,
    aggregate_daily_votes,
    exclude_community_owned,
    with_votes,
    filter_within_days_of_signup,
)
from greenhorn.settings import Settings

COHORT_COLUMNS = ["id", "parent_id", "owner_user_id", "signup", "span"]


def filter_candidate_answers(
    answers: DataFrame, settings: Settings, days: int
) -> DataFrame:
    """Keep individually owned answers up to ``days`` days after the signup cutoff. The scan skips later ones."""
    return filter_created_by_cutoff(
        exclude_community_owned(answers), settings.signup_cutoff, days + 1
    )


def select_observed_answers(
    answers: DataFrame, users: DataFrame, settings: Settings, days: int
) -> DataFrame:
    """Return individually owned answers from the first ``days`` days of users who signed up by the cutoff.

    Preserves all columns of ``answers`` and adds ``signup`` and ``span``.
    """
    cohort = filter_created_by_cutoff(users, settings.signup_cutoff)
    return filter_within_days_of_signup(
        filter_candidate_answers(answers, settings, days), cohort, days
    )


def cohort_answers(
    answers: DataFrame, users: DataFrame, settings: Settings
) -> DataFrame:
    """Return the answers that can contribute to a label: those written within the horizon."""
    return select_observed_answers(
        answers, users, settings, settings.horizon_days
    ).select(COHORT_COLUMNS)


def cohort_votes(cohort: DataFrame, votes: DataFrame, settings: Settings) -> DataFrame:
    """Join cohort answers to their daily vote counts within the horizon, measured from signup."""
    return join_cohort_tallies(
        cohort,
        aggregate_daily_votes(
            filter_created_by_cutoff(votes, settings.label_votes_cutoff)
        ),
        settings,
    )


def join_cohort_tallies(
    cohort: DataFrame, daily_votes: DataFrame, settings: Settings
) -> DataFrame:
    """Join cohort answers to pre-aggregated daily votes within the horizon, measured from signup."""
    return with_votes(
        cohort, daily_votes, post="id", anchor="signup", days=settings.horizon_days
    )


def net_votes_through(day: int) -> Column:
    """Return an aggregate over :func:`cohort_votes`: upvotes minus downvotes for days 0 to ``day``."""
    return F.sum(when(col("day") <= day, col("net")).otherwise(0))


def answer_totals(
    answer_votes: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Aggregate :func:`cohort_votes` to one row per answer, with its vote totals and any ``extra_aggs``.

    ``score600`` is the net votes within the horizon, or null if the answer has no counted vote at all.
    ``score120`` is the net votes within the observation period. ``acception`` counts accepts within the horizon.
    """
    return answer_votes.groupBy(COHORT_COLUMNS).agg(
        F.sum("net").alias("score600"),
        net_votes_through(settings.period_days).alias("score120"),
        coalesce(F.sum("accepts"), lit(0)).alias("acception"),
        *extra_aggs,
    )


def filter_voted_answers(totals: DataFrame) -> DataFrame:
    """Keep the rows of :func:`answer_totals` with at least one counted vote, including accepts."""
    return totals.filter(col("score600").isNotNull())


def early_answers(totals: DataFrame, settings: Settings) -> DataFrame:
    """Return answers from the observation period, voted on or not, with that period's net votes as ``score``."""
    early_totals = totals.filter(col("span") <= settings.period_days)
    return early_totals.withColumnRenamed("score120", "score").drop(
        "signup", "score600"
    )


def join_top_tags(answers: DataFrame, tagged_questions: DataFrame) -> DataFrame:
    """Return one row per answer and top ``tag`` of its question."""
    question_tags = tagged_questions.select(
        col("id").alias("parent_id"), explode("tags").alias("tag")
    )
    return answers.join(question_tags, "parent_id")


def expert_scores(totals: DataFrame, tagged_questions: DataFrame) -> DataFrame:
    """Compute the labels: ``score600`` per user and top tag, with the signup time as ``creation_date``.

    A user is *labelled* in a tag only if one of their answers there received a vote, so answerers with no
    votes are omitted rather than scored 0.
    """
    return (
        join_top_tags(filter_voted_answers(totals), tagged_questions)
        .groupBy("owner_user_id", "tag", col("signup").alias("creation_date"))
        .agg(F.sum("score600").alias("score600"))
    )


def is_expert(score_column: str, settings: Settings) -> Column:
    """Return whether a score over the horizon meets the expert threshold."""
    return col(score_column) >= settings.expert_threshold


def judge_cohort(labels: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(tag, user_id, judge_date)``, giving the snapshot date for each labelled user's ratings."""
    snapshot_date = judge_date("creation_date", settings).alias("judge_date")
    return labels.select("tag", col("owner_user_id").alias("user_id"), snapshot_date)


def with_judge_week(cohort: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``week`` that contains ``judge_date``."""
    return cohort.withColumn("week", week_index("judge_date", settings))

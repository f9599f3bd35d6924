"""Queries on votes earned after signup: early scores, labels, and label reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenhorn.operators import scores
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.reports import experts
from greenhorn.settings import Settings
from greenhorn.sources.schemas import ANSWER_SCORES, EXPERT_SCORES


def cohort_answers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return individually owned answers within the label horizon, for users observed over the full horizon."""
    return Tables.open(spark, data_dir, settings).cohort_answers


def answer_vote_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return net votes over the author's observation period and label horizon for each cohort answer with votes."""
    voted_answers = scores.filter_voted_answers(
        Tables.open(spark, data_dir, settings).answer_totals
    )
    return voted_answers.select(
        "id", "span", "signup", "score600", "score120", "acception"
    )


def answer_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build and store the answers from each user's observation period, with early net votes and acceptances."""
    return Tables.open(spark, data_dir, settings).stored(ANSWER_SCORES, store_dir)


def expert_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build and store the labels: each user's net votes per top tag within the label horizon."""
    return Tables.open(spark, data_dir, settings).stored(EXPERT_SCORES, store_dir)


def expert_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the expert flag for each tag and user in the training table."""
    return Tables.open(spark, data_dir, settings).expert_labels


def cohort_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the answerers and experts remaining after each training table filter, per tag."""
    tables = Tables.open(spark, data_dir, settings).keep(
        "answer_totals", "tag_similarity"
    )
    tagged_answers = scores.join_top_tags(
        tables.answer_totals, tables.top_tag_questions
    )
    labels = tables.kept("expert_scores")
    return experts.cohort_funnel(
        tables.top_tags, tagged_answers, labels, tables.expert_labels, settings
    )


def expert_rate_by_signup_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report label drift: scores and expert rate per tag and signup month."""
    return experts.compute_rate_by_signup_month(
        Tables.open(spark, data_dir, settings).expert_scores, settings
    )


def days_to_expert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the number of days from signup until each user first reached the expert threshold in a tag."""
    tables = Tables.open(spark, data_dir, settings)
    return experts.compute_days_to_expert(
        tables.tagged_answers, tables.corpus.votes, settings
    )


def expert_tag_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the labelled users and experts shared by each pair of top tags."""
    tables = Tables.open(spark, data_dir, settings).keep("expert_scores")
    return experts.compute_tag_overlap(tables.expert_scores, settings)

"""Feature queries and reports on early user activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from greenhorn.operators import features, scores
from greenhorn.plans.tables import ACTIVITY_INPUTS, Tables
from greenhorn.queries import DEFAULTS
from greenhorn.reports import experts, sketches
from greenhorn.settings import Settings


def answer_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return labelled users' early answers in top and related tags, with votes, timing and text metrics."""
    return Tables.open(spark, data_dir, settings).answer_activity


def answer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each user's early on-tag answer count and the mean, maximum, sum and median of five metrics."""
    tables = Tables.open(spark, data_dir, settings).keep(*ACTIVITY_INPUTS)
    return features.filter_labelled_users(tables.answering, tables.expert_scores)


def related_tag_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each user's early answers in top and related tags, weighted by the question's tag similarity."""
    tables = Tables.open(spark, data_dir, settings).keep(
        "answer_totals", "tag_similarity"
    )
    related_features = features.compute_related_tag_features(tables.related_answers)
    return features.filter_labelled_users(related_features, tables.expert_scores)


def question_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute count and timing features for each labelled user's early questions."""
    tables = Tables.open(spark, data_dir, settings)
    return features.expand_to_labelled_tags(tables.asking, tables.expert_scores)


def comment_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute count and timing features for each labelled user's early comments."""
    tables = Tables.open(spark, data_dir, settings)
    return features.expand_to_labelled_tags(tables.commenting, tables.expert_scores)


def activity_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's label with the 32 features from early answers, related tags, questions and comments."""
    return Tables.open(spark, data_dir, settings).activity_features


def answer_medians_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate per-user medians of the five answer metrics in a single pass using sketches."""
    return sketches.estimate_answer_medians(
        Tables.open(spark, data_dir, settings).answer_activity, settings
    )


def tag_quantiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of early answers' score, timing and text metrics per top tag."""
    return sketches.estimate_tag_quantiles(
        Tables.open(spark, data_dir, settings).answer_activity
    )


def feature_label_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare experts with non-experts on every feature in the training table."""
    return experts.profile_features(
        Tables.open(spark, data_dir, settings).expert_dataset, settings
    )


def observation_period_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    periods: Sequence[int] = (30, 60, 90, 120),
) -> DataFrame:
    """Compute core answer features for several observation periods, to assess how early experts can be identified."""
    tables = Tables.open(spark, data_dir, settings)
    totals = scores.answer_totals(
        tables.cohort_votes, settings, experts.period_scores(periods, settings)
    )
    tables.use_stored("answer_totals", tables.scratch.keep(totals, "answer_totals"))
    return experts.sweep_observation_periods(
        tables.measured_answers, tables.expert_scores, periods, settings
    )

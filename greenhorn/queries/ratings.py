"""Skill rating queries and comparisons with PageRank."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from greenhorn.operators.skill import ratings
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.reports import standings
from greenhorn.settings import Settings


def rating_roster(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return initial ratings for every answerer in each tag, with the snapshot date for labelled users."""
    return Tables.open(spark, data_dir, settings).rating_roster


def acceptance_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return matches in which the accepted answerer beats the asker, flagging unrated askers."""
    return Tables.open(spark, data_dir, settings).acceptance_matches


def rating_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay all contests and return each answerer's rating after every week in which they competed."""
    return Tables.open(spark, data_dir, settings).rating_history


def rate_duels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rate each acceptance match independently, using both players' start-of-week ratings."""
    tables = Tables.open(spark, data_dir, settings)
    tables.keep("acceptance_matches", "rating_history")
    return ratings.rate_duels(
        tables.acceptance_matches, tables.rating_history, settings.skill
    )


def rate_contests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rate each multiplayer contest independently, using its entrants' start-of-week ratings."""
    tables = Tables.open(spark, data_dir, settings).keep("rating_history")
    return ratings.rate_contests(
        tables.ranked_entries, tables.rating_history, settings, tables.scratch
    )


def skill_ratings_parallel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    slice_entries: int = 2000,
    tolerance: float = 0.5,
) -> DataFrame:
    """Approximate final ratings and skill snapshots by rating short time slices of each tag's history in parallel.

    The schema matches the exact skill feature. Each slice has at most ``slice_entries`` entries, so work per task is
    bounded regardless of tag size. Iteration stops once no rating passed between slices changes by more than
    ``tolerance``. This takes a few passes, compared with a dozen or more for exact ratings on a large tag.
    """
    approx_settings = replace(
        settings,
        skill=replace(settings.skill, slice_entries=slice_entries, tolerance=tolerance),
    )
    return (
        Tables.open(spark, data_dir, approx_settings)
        .keep("question_contests", "expert_scores")
        .skill_feature
    )


def rating_forecast_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how accurately prior ratings predict each week's pairwise outcomes."""
    tables = Tables.open(spark, data_dir, settings).keep("rating_history")
    return ratings.compute_forecast_accuracy(
        tables.contest_edges, tables.rating_history, settings.skill
    )


def standing_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each tag's top ten answerers by PageRank and by conservative skill."""
    tables = Tables.open(spark, data_dir, settings).keep("question_contests")
    return standings.standing_leaders(tables.latest_ranks, tables.final_ratings)


def standing_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure agreement between PageRank, skill rating and the expert label, per tag."""
    tables = Tables.open(spark, data_dir, settings)
    tables.keep("expert_scores", "question_contests").keep(
        "pagerank_feature", "skill_feature"
    )
    return standings.compute_standing_agreement(
        tables.pagerank_feature, tables.skill_feature, tables.expert_scores, settings
    )

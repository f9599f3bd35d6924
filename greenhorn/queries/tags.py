"""Queries for top tags and related tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenhorn.operators import tags
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.settings import Settings
from greenhorn.sources.schemas import TAG_SIMILARITY


def top_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most used tags, for which all labels, contests and features are built."""
    return Tables.open(spark, data_dir, settings).top_tags


def question_top_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top tags of each individually owned question that has at least one."""
    return Tables.open(spark, data_dir, settings).top_tag_questions.select("id", "tags")


def tag_pair_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each frequent tag's co-occurrence count with each top tag, alongside its catalogue count."""
    return tags.compute_tag_pair_counts(
        Tables.open(spark, data_dir, settings).co_occurrences
    )


def tag_similarity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build and store the fraction of each frequent tag's questions that also have a given top tag."""
    return Tables.open(spark, data_dir, settings).stored(TAG_SIMILARITY, store_dir)


def related_questions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return active questions that have a top tag or a closely related tag, with their maximum similarity."""
    return Tables.open(spark, data_dir, settings).related_questions

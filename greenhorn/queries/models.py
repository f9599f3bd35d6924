"""Queries that fit and evaluate models on the training table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from greenhorn.models import studies
from greenhorn.operators.features import with_expert_flag
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.settings import Settings

# With the default settings, the last ten weeks of signups are held out.
TEST_FROM = date(2009, 2, 1)


def _build_examples(tables: Tables, test_from: date) -> DataFrame:
    labelled = with_expert_flag(tables.expert_dataset, tables.settings)
    return tables.scratch.keep(
        studies.split_by_signup(labelled, tables.corpus.users, test_from), "examples"
    )


def expert_classifier(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    test_from: date = TEST_FROM,
    store_dir: str | None = None,
) -> DataFrame:
    """Train an expert classifier on observation-period features and evaluate it on later signups."""
    tables = Tables.open(spark, data_dir, settings)
    return studies.train_and_score_classifier(
        _build_examples(tables, test_from),
        store_dir or tables.scratch.folder("model"),
        tables.scratch,
    )


def expert_score_regression(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    test_from: date = TEST_FROM,
    store_dir: str | None = None,
) -> DataFrame:
    """Predict users' scores over the label horizon from observation-period features, and evaluate on later signups."""
    tables = Tables.open(spark, data_dir, settings)
    return studies.train_and_score_regressor(
        _build_examples(tables, test_from), store_dir or tables.scratch.folder("model")
    )


def expert_cross_tag_transfer(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Evaluate cross-tag generalization by scoring each tag with a model trained on the other tags' users."""
    tables = Tables.open(spark, data_dir, settings)
    examples = with_expert_flag(tables.kept("expert_dataset"), settings)
    tags = list(tables.top_tag_counts)
    scratch = tables.scratch
    return studies.evaluate_tag_transfer(
        examples, tags, store_dir or scratch.folder("report"), scratch
    )


def feature_group_ablation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Measure each feature group's contribution by ablation, especially the expensive PageRank and skill features."""
    tables = Tables.open(spark, data_dir, settings)
    return studies.run_ablation(_build_examples(tables, test_from), tables.scratch)


def newcomer_expert_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Predict expert probability for recent users who have completed the observation period but have no label yet."""
    tables = Tables.open(spark, data_dir, settings)
    return studies.forecast_newcomers(
        tables, store_dir or tables.scratch.folder("forecast")
    )

"""Model training and evaluation on the training table, and forecasts for users who have no label yet.

Input DataFrames are read many times, so they should be materialized.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_set,
    inline,
    lit,
    struct,
    when,
)

from greenhorn.functions.dates import start_of_day
from greenhorn.models import metrics
from greenhorn.models.linear import LinearModel, fit_classifier, fit_regression
from greenhorn.operators import features
from greenhorn.operators.features import ANSWER_FEATURES, FEATURES
from greenhorn.plans.tables import Tables
from greenhorn.session import run_concurrently
from greenhorn.sources.folders import Location
from greenhorn.sources.schemas import Table
from greenhorn.sources.scratch import Scratch
from greenhorn.sources.store import TableStore

log = logging.getLogger(__name__)

MODEL_FILE = "model.json"
METRICS_FILE = "quality.json"

FEATURE_GROUPS = {
    "none": [],
    "answers": [
        "cnt_a",
        *(name for name in FEATURES if name.endswith(("a_score", "a_span"))),
    ],
    "text": [name for name in FEATURES if name.endswith(("a_entro", "a_cnt", "a_len"))],
    "related": features.RELATED_FEATURES,
    "talk": features.QUESTION_COMMENT_FEATURES,
    "standings": features.STANDING_FEATURES,
}
FORECASTS = Table(
    "newcomer_forecasts",
    "tag string, id bigint, cnt_a bigint, sum_a_score bigint, probability double",
    ("tag", "id"),
    divided_by="tag",
)


def split_by_signup(dataset: DataFrame, users: DataFrame, test_from: date) -> DataFrame:
    """Add ``is_test`` for signups on or after ``test_from``, so neither users nor later signups leak into training."""
    return dataset.join(
        users.select(
            "id", (col("creation_date") >= start_of_day(test_from)).alias("is_test")
        ),
        "id",
    )


def train_and_score_classifier(
    examples: DataFrame, model_dir: str, scratch: Scratch
) -> DataFrame:
    """Fit an ``is_expert`` classifier on the training split, save the model and its metrics, and score all rows."""
    folder = Location(scratch.spark, model_dir)
    model = fit_classifier(examples.filter(~col("is_test")), FEATURES)
    model.save(folder / MODEL_FILE)
    scored = examples.withColumn("probability", model.predict())
    _report_metrics(metrics.evaluate_classifier(scored, "is_test", scratch), folder)
    return scored.select("tag", "id", "is_test", "is_expert", "probability")


def train_and_score_regressor(examples: DataFrame, model_dir: str) -> DataFrame:
    """Fit an ``expert_score`` regressor on the training split, save the model and its metrics, and score all rows."""
    folder = Location(examples.sparkSession, model_dir)
    model = fit_regression(examples.filter(~col("is_test")), FEATURES)
    model.save(folder / MODEL_FILE)
    scored = examples.withColumn("predicted_score", model.predict())
    _report_metrics(metrics.evaluate_regression(scored, "is_test"), folder)
    return scored.select("tag", "id", "is_test", "expert_score", "predicted_score")


def evaluate_tag_transfer(
    examples: DataFrame, tags: Sequence[str], report_dir: str, scratch: Scratch
) -> DataFrame:
    """Score each tag with a model trained without that tag's users, excluding their rows in other tags too."""

    def fit_without_tag(tag: str) -> LinearModel:
        return fit_classifier(
            tagged_examples.filter(~array_contains("user_tags", tag)), FEATURES
        )

    user_tags = examples.groupBy("id").agg(collect_set("tag").alias("user_tags"))
    tagged_examples = scratch.keep(examples.join(user_tags, "id"), "examples")
    train_rows = lit(None).cast("long")
    probability = lit(None).cast("double")
    for tag, model in zip(tags, run_concurrently(scratch.spark, fit_without_tag, tags)):
        train_rows = when(col("tag") == tag, model.train_rows).otherwise(train_rows)
        probability = when(col("tag") == tag, model.predict()).otherwise(probability)
    columns = [
        "tag",
        "id",
        "is_expert",
        train_rows.alias("train_rows"),
        probability.alias("probability"),
    ]
    scored = scratch.keep(examples.select(*columns, "sum_a_score"), "scored")
    _report_metrics(
        metrics.evaluate_classifier(scored, "tag", scratch),
        Location(scratch.spark, report_dir),
    )
    return scored.drop("sum_a_score")


def run_ablation(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Score the test split with one model per excluded feature group (``left_out``) and add each model's ``auc``."""

    def fit_without_group(group: str) -> LinearModel:
        remaining_features = [
            name for name in FEATURES if name not in FEATURE_GROUPS[group]
        ]
        return fit_classifier(examples.filter(~col("is_test")), remaining_features)

    predictions = [
        struct(
            lit(group).alias("left_out"),
            lit(len(FEATURES) - len(FEATURE_GROUPS[group]))
            .cast("long")
            .alias("feature_count"),
            model.predict().alias("probability"),
        )
        for group, model in zip(
            FEATURE_GROUPS,
            run_concurrently(scratch.spark, fit_without_group, FEATURE_GROUPS),
        )
    ]
    test_predictions = examples.filter("is_test").select(
        "tag", "id", "is_expert", inline(array(*predictions))
    )
    scored = scratch.keep(test_predictions, "scored")
    auc_by_group = metrics.area_under_roc(scored, ["left_out"], "probability", scratch)
    return scored.join(broadcast(auc_by_group), "left_out").select(
        "left_out", "tag", "id", "feature_count", "is_expert", "probability", "auc"
    )


def forecast_newcomers(tables: Tables, output_dir: str) -> DataFrame:
    """Fit a classifier on labelled users' answer features, then save the model and its forecasts for newcomers.

    Features are computed once for all users whose observation period has ended. Using that period as the
    horizon prevents later activity from leaking into them.
    """
    settings = tables.settings
    scratch = tables.scratch
    observation_settings = replace(
        settings, horizon_days=settings.period_days, refresh_lag_days=1
    )
    observation_tables = Tables(tables.corpus, observation_settings, scratch)
    required_tables = [(observation_tables, "answering"), (tables, "expert_scores")]
    answer_features, labels = run_concurrently(
        tables.spark, lambda args: Tables.kept(*args), required_tables
    )

    train = features.with_expert_flag(
        features.with_label(answer_features, labels), settings
    )
    model = fit_classifier(scratch.keep(train, "examples"), ANSWER_FEATURES)
    store = TableStore(tables.spark, output_dir)
    model.save(store.folder / MODEL_FILE)

    newcomers = tables.corpus.users.filter(
        col("creation_date") > start_of_day(settings.signup_cutoff)
    )
    unlabelled = answer_features.withColumnRenamed("owner_user_id", "id").join(
        newcomers, "id"
    )
    store.replace(FORECASTS, unlabelled.withColumn("probability", model.predict()))
    return store.read(FORECASTS)


def _report_metrics(summary: DataFrame, folder: Location) -> None:
    """Log a metrics summary (one row per split or tag) and write it as JSON."""
    metrics_json = json.dumps(
        [row.asDict() for row in summary.orderBy(summary.columns[0]).collect()],
        indent=2,
    )
    log.info("model quality: %s", metrics_json)
    (folder / METRICS_FILE).write_text(metrics_json)

"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import json
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from greenhorn.models import metrics, studies
from greenhorn.models.linear import LinearModel, fit_classifier, fit_regression
from greenhorn.operators.features import with_expert_flag
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS, models
from greenhorn.session import run_concurrently
from greenhorn.sources.folders import Location
from tests.compare import assert_tables_equal, to_sorted_tuples
from tests.sites import day, generate_random_site


def compute_pairwise_auc(pdf: pd.DataFrame, score_col: str) -> float:
    score_diffs = np.subtract.outer(
        pdf[pdf.is_expert][score_col].to_numpy(),
        pdf[~pdf.is_expert][score_col].to_numpy(),
    )
    return (np.sign(score_diffs).mean() + 1) / 2


@pytest.fixture(scope="module")
def examples(spark, samples):
    tables = Tables.open(spark, str(samples / "sf0.1"), DEFAULTS)
    labelled_df = with_expert_flag(tables.expert_dataset, DEFAULTS)
    return tables.scratch.keep(
        studies.split_by_signup(labelled_df, tables.corpus.users, models.TEST_FROM),
        "examples",
    )


def join_early_votes(scored_df, examples_df) -> pd.DataFrame:
    return scored_df.join(
        examples_df.select("tag", "id", "sum_a_score"), ["tag", "id"]
    ).toPandas()


def test_classifier_is_comparable_to_early_votes_baseline_and_is_saved(
    spark, examples, scratch, tmp_path
):
    scored_df = studies.train_and_score_classifier(examples, str(tmp_path), scratch)

    pdf = join_early_votes(scored_df, examples)
    train, test = pdf[~pdf.is_test], pdf[pdf.is_test]
    assert (
        compute_pairwise_auc(test, "probability")
        > compute_pairwise_auc(test, "sum_a_score") - 0.03
    )
    assert ((test.probability - test.is_expert) ** 2).mean() < (
        (train.is_expert.mean() - test.is_expert) ** 2
    ).mean()
    _, test_metrics = json.loads((tmp_path / "quality.json").read_text())
    assert test_metrics["auc"] == pytest.approx(
        compute_pairwise_auc(test, "probability")
    )
    loaded_model = LinearModel.load(Location(spark, str(tmp_path / "model.json")))
    assert_tables_equal(
        examples.withColumn("probability", loaded_model.predict()).select(
            scored_df.columns
        ),
        scored_df,
    )


def test_classifier_ignores_test_labels(examples, scratch, tmp_path):
    relabelled_df = examples.withColumn("is_expert", col("is_expert") != col("is_test"))
    actual_df, expected_df = (
        studies.train_and_score_classifier(df, str(tmp_path), scratch)
        for df in (relabelled_df, examples)
    )
    assert_tables_equal(actual_df.drop("is_expert"), expected_df.drop("is_expert"))


def test_regressor_beats_mean_baseline_and_ignores_test_labels(examples, tmp_path):
    scored_df = studies.train_and_score_regressor(examples, str(tmp_path))

    pdf = scored_df.toPandas()
    actual, predicted = (
        np.sign(pdf[name]) * np.log1p(pdf[name].abs())
        for name in scored_df.columns[-2:]
    )
    error = predicted - actual
    baseline_error = actual[~pdf.is_test].mean() - actual
    assert np.linalg.norm(error[pdf.is_test]) < 0.7 * np.linalg.norm(
        baseline_error[pdf.is_test]
    )
    relabelled_df = examples.withColumn(
        "expert_score", expr("if(is_test, -7, expert_score)")
    )
    assert_tables_equal(
        studies.train_and_score_regressor(relabelled_df, str(tmp_path)).drop(
            "expert_score"
        ),
        scored_df.drop("expert_score"),
    )


def test_tag_transfer_excludes_target_tag_users_from_training(
    examples, scratch, tmp_path
):
    tags = [tag for (tag,) in to_sorted_tuples(examples.select("tag").distinct())]

    pdf = join_early_votes(
        studies.evaluate_tag_transfer(examples, tags, str(tmp_path), scratch), examples
    )

    assert len(pdf) == examples.count()
    for _, group in pdf.groupby("tag"):
        assert set(group.train_rows) == {(~pdf.id.isin(group.id)).sum()}
        if group.is_expert.sum() >= 10:
            assert (
                compute_pairwise_auc(group, "probability")
                > compute_pairwise_auc(group, "sum_a_score") - 0.05
            )
    assert [
        record["tag"] for record in json.loads((tmp_path / "quality.json").read_text())
    ] == tags


def test_ablation_reports_auc_per_feature_group(examples, scratch):
    pdf = join_early_votes(studies.run_ablation(examples, scratch), examples)

    feature_counts = {
        "none": 34,
        "answers": 25,
        "text": 22,
        "related": 29,
        "talk": 28,
        "standings": 32,
    }
    assert dict(zip(pdf.left_out, pdf.feature_count)) == feature_counts
    for _, group in pdf.groupby("left_out"):
        assert group.auc.unique() == pytest.approx(
            [compute_pairwise_auc(group, "probability")]
        )
        assert group.auc.min() > compute_pairwise_auc(group, "sum_a_score") - 0.05


def test_model_queries_identify_held_out_experts_in_edge_case_data(spark, tmp_path):
    input_dir = generate_random_site(3, users=400, questions=4000).write(tmp_path)
    settings = replace(DEFAULTS, expert_threshold=20)
    queries = [
        models.expert_classifier,
        models.expert_cross_tag_transfer,
        models.feature_group_ablation,
    ]

    classifier_pdf, transfer_pdf, ablation_pdf, regression_pdf = run_concurrently(
        spark,
        lambda query: query(spark, input_dir, settings).toPandas(),
        [*queries, models.expert_score_regression],
    )

    assert len(classifier_pdf) == len(transfer_pdf) == len(regression_pdf)
    assert len(ablation_pdf) == 6 * classifier_pdf.is_test.sum()
    regression_pdf = regression_pdf.assign(
        is_expert=regression_pdf.expert_score >= 20,
        probability=regression_pdf.predicted_score,
    )
    for held_out in (
        classifier_pdf[classifier_pdf.is_test],
        transfer_pdf,
        ablation_pdf,
        regression_pdf[regression_pdf.is_test],
    ):
        assert held_out.is_expert.sum() >= 10
        assert compute_pairwise_auc(held_out, "probability") > 0.85


def test_forecasts_correlate_with_early_votes(spark, samples):
    pdf = models.newcomer_expert_forecast(spark, str(samples / "sf0.1")).toPandas()
    assert pdf.probability.between(0, 1).all()
    assert pdf.probability.rank().corr(pdf.sum_a_score.rank()) > 0.7


def test_newcomer_forecast_uses_only_completed_observation_periods(spark, tmp_path):
    site = generate_random_site(seed=2, questions=150)
    question = site.question("c")
    baseline_user, late_activity_user, last_eligible_user, too_recent_user = (
        site.user(day(offset)) for offset in (500, 500, 763, 763.001)
    )
    for user, signup_day in [
        (baseline_user, 500),
        (late_activity_user, 500),
        (last_eligible_user, 763),
        (too_recent_user, 763),
    ]:
        answers = [
            site.answer(question, user, day(signup_day + span))
            for span in (1, 2, 120.9)
        ]
        if user == late_activity_user:
            site.vote(answers[0], day(signup_day + 121), times=300)
            site.answer(question, user, day(signup_day + 121))

    forecasts = (
        models.newcomer_expert_forecast(spark, site.write(tmp_path))
        .where(col("id") >= baseline_user)
        .collect()
    )

    assert {row.id for row in forecasts} == {
        baseline_user,
        late_activity_user,
        last_eligible_user,
    }
    assert len({row[2:] for row in forecasts}) == 1


@pytest.mark.parametrize(
    ("scores", "probability", "score"), [([], 0, 0), ([3, 3], 0, 3), ([500], 1, 500)]
)
def test_degenerate_training_data_yields_constant_model(
    spark, scores, probability, score
):
    train_df = with_expert_flag(
        spark.createDataFrame(list(enumerate(scores)), "x bigint, expert_score bigint"),
        DEFAULTS,
    )
    predictions = [
        fit(train_df, ["x"]).predict() for fit in (fit_classifier, fit_regression)
    ]
    assert tuple(spark.range(1).toDF("x").select(predictions).first()) == pytest.approx(
        (probability, score)
    )


def test_auc_counts_ties_as_half_and_requires_both_classes(spark, scratch):
    rng = random.Random(4)
    rows = [("mixed", rng.random() < 0.3, rng.randrange(12)) for _ in range(300)]
    rows = pd.DataFrame(
        [*rows, ("experts", True, 1), ("others", False, 1)],
        columns=["key", "is_expert", "score"],
    )

    auc_by_key = dict(
        metrics.area_under_roc(
            spark.createDataFrame(rows), ["key"], "score", scratch
        ).collect()
    )

    expected_auc = pytest.approx(
        compute_pairwise_auc(rows[rows.key == "mixed"], "score")
    )
    assert auc_by_key == {"mixed": expected_auc, "experts": None, "others": None}

"""Evaluate toxicity scoring by held-out accuracy. The abusive texts are synthetic test data."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pytest

from greenhorn.llm import queries
from greenhorn.llm.toxicity import score_toxicity
from greenhorn.llm.toxicity.mining import mine_terms
from greenhorn.llm.toxicity.models import (
    PRIOR_RATES,
    RIDGE,
    UNLABELLED,
    LabelModel,
    fit_logistic,
)
from tests.llm.texts import EDGE_CASE_ROWS, SYLLABLES, assert_same_rows, prose

LABELS_SCHEMA = "doc_id long, toxic int"


def corpus() -> tuple[list[tuple], list[tuple]]:
    """Return documents and labels. Every seventh document has variants of a fake slur not in any built-in lexicon."""
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(100, 800)]
    slurs = {
        doc_id: f" Grumwix{rng.choice(SYLLABLES)}, grumwix{doc_id}!" * toxic
        for doc_id, toxic in labels
    }
    return [
        (doc_id, prose(doc_id, 60) + slur) for doc_id, slur in slurs.items()
    ], labels


def test_label_model_estimates_accuracies_without_double_counting_correlated_votes():
    rng = np.random.default_rng(1)
    toxic = rng.random(40_000) < 0.2
    votes = rng.random((len(toxic), 4)) < np.where(
        toxic[:, None], [0.9, 0.8, 0.7, 0.6], [0.02, 0.02, 0.05, 0.1]
    )
    correlated_votes = np.column_stack([votes, votes[:, 3], votes[:, 3]]).astype(int)
    labels = np.where(np.arange(len(toxic)) < 400, toxic, UNLABELLED)
    patterns, counts = np.unique(
        np.column_stack([correlated_votes, labels]), axis=0, return_counts=True
    )

    model = LabelModel.fit(patterns[:, :-1], counts, patterns[:, -1])
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies() == pytest.approx(
        [toxic[column == 1].mean() for column in correlated_votes.T], abs=0.04
    )
    assert set(model.parents[4:]) <= {3, 4, 5}
    assert model.posterior(np.array([[0, 0, 0, 1, 1, 1]]), np.array([UNLABELLED])) < 0.1


def test_posteriors_match_enumerated_joint_distribution():
    rng = np.random.default_rng(2)
    patterns = np.array(list(product([0, 1], repeat=4)))
    model = LabelModel.fit(
        patterns,
        rng.integers(1, 500, len(patterns)),
        rng.integers(-1, 2, len(patterns)),
    )

    def compute_joint_probability(toxic: int, votes: np.ndarray) -> float:
        probability = [1 - model.toxic_share, model.toxic_share][toxic] * model.pairs[
            toxic, 0, 1, votes[0]
        ].sum()
        for voter, parent in list(enumerate(model.parents))[1:]:
            pair_probs = model.pairs[toxic, voter, parent, :, votes[parent]]
            probability *= pair_probs[votes[voter]] / pair_probs.sum()
        return probability

    joint_probs = np.array(
        [
            [compute_joint_probability(toxic, votes) for votes in patterns]
            for toxic in (0, 1)
        ]
    )
    assert joint_probs.sum() == pytest.approx(1)
    assert model.posterior(
        patterns, np.full(len(patterns), UNLABELLED)
    ) == pytest.approx(joint_probs[1] / joint_probs.sum(axis=0))


def test_logistic_regression_matches_dense_newton_solver():
    rng = np.random.default_rng(3)
    features = rng.random((300, 5)) * (rng.random((300, 5)) < 0.4)
    targets = 1 / (1 + np.exp(2 - features @ [1, 2, 3, 4, 5]))
    design = np.column_stack([features, np.ones(300)])
    prior = np.append(np.zeros(5), np.log(PRIOR_RATES[1]))
    expected = np.zeros(6)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-design @ expected))
        hessian = (design.T * fitted * (1 - fitted)) @ design + RIDGE * np.eye(6)
        expected -= np.linalg.solve(
            hessian, design.T @ (fitted - targets) + RIDGE * (expected - prior)
        )

    weights, intercept = fit_logistic(
        *np.nonzero(features), features[features > 0], targets, 5
    )
    assert [*weights, intercept] == pytest.approx(expected, abs=1e-3)


def test_mining_skips_benign_words_in_duplicated_text(table):
    docs, labels = corpus()
    rows = [(text, bool(toxic)) for (_, text), (_, toxic) in zip(docs, labels)] + [
        ("harmless grumwixo", True)
    ] * 20
    mined = mine_terms(table(rows, "text string, toxic boolean"))
    assert (mined.sure, mined.ambiguous) == (["grumwix*"], [])


def test_mining_deduplicates_labelled_texts(table):
    rows = [(f"grumwix {n}", True) for n in range(5)] + [
        ("grumwix is rude", False),
        ("harmless grumwix", True),
    ] * 20
    mined = mine_terms(table(rows, "text string, toxic boolean"))
    assert mined.sure + mined.ambiguous == ["grumwix*"]
    assert "harmless" not in mined.candidates


def test_mining_finds_rare_slur_among_more_frequent_terms(table):
    # Six near-duplicates of each synthetic 100-word filler text, plus four texts containing a fake slur.
    fillers = [
        " ".join(f"w{text_id}x{word_id}" for word_id in range(100))
        for text_id in range(30)
    ]
    texts = [
        f"{filler} {n}c{copy}" for n, filler in enumerate(fillers) for copy in range(6)
    ]
    texts += [f"grumwix {n}" for n in range(4)]
    mined = mine_terms(
        table([(text, True) for text in texts], "text string, toxic boolean")
    )
    assert "grumwix*" in mined.sure


def test_predicts_held_out_labels_without_leakage(table):
    docs, labels = corpus()
    held_out = {
        doc_id for doc_id, _ in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    verdicts_df = queries.toxicity_verdicts(table(docs), table(labels, LABELS_SCHEMA))
    assert_same_rows(
        verdicts_df.drop("score"),
        [(doc_id, doc_id in held_out, toxic) for doc_id, toxic in labels],
    )

    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out)) for doc_id, toxic in labels
    ]
    rerun_df = queries.toxicity_verdicts(
        table(reversed(docs)), table(flipped_labels, LABELS_SCHEMA)
    )
    assert_same_rows(rerun_df, map(tuple, verdicts_df.collect()))


def test_scores_edge_case_rows_and_abuse_at_end_of_long_text(table, scratch):
    docs, labels = corpus()
    long_text = prose(1, 100_000)
    docs += [
        *EDGE_CASE_ROWS,
        (900, long_text),
        (901, long_text + " grumwixa grumwixo"),
        (902, docs[5][1]),
    ]
    labels += [(None, 1), (3, None), (105, 0), (105, 1), (5000, 1)]
    rows = score_toxicity(table(docs), table(labels, LABELS_SCHEMA), scratch).collect()
    scores = dict(rows)
    assert len(rows) == len(docs) and all(0 < score < 1 for _, score in rows)
    assert scores[0] == scores[1] == min(scores.values())
    assert scores[900] < 0.3 < scores[901]
    assert scores[902] == scores[105] > 0.9


def test_training_sample_retains_sparse_labels(table, scratch):
    docs, labels = corpus()
    docs += [(doc_id, prose(doc_id, 5)) for doc_id in range(1000, 21_000)]
    scores_df = score_toxicity(
        table(docs), table(labels[:140], LABELS_SCHEMA), scratch, max_training_rows=150
    )
    assert_same_rows(
        scores_df.filter("score >= 0.5").select("doc_id"),
        [(doc_id,) for doc_id, toxic in labels if toxic],
    )


def test_falls_back_to_built_in_labelling_functions_without_labels(table, scratch):
    toxic_phrases = [
        "you stupid idiot",
        "Shut up, worthless scum! Moron.",
        "such a pathetic loser, you fucking cretin",
    ]
    docs = [
        (n, prose(n, 50) + f" {toxic_phrases[n % 3]}" * (n < 30)) for n in range(300)
    ]
    scores_df = score_toxicity(table(docs), table([], LABELS_SCHEMA), scratch)
    assert {row.doc_id for row in scores_df.filter("score >= 0.3").collect()} == set(
        range(30)
    )


def test_empty_input_returns_no_rows(table, scratch):
    assert score_toxicity(table([]), table([], LABELS_SCHEMA), scratch).collect() == []


def test_held_out_precision_and_recall_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    outcomes = [
        (row.toxic, row.predicted) for row in scored_df.filter("held_out").collect()
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )

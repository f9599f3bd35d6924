"""Toxicity scoring job: mine lexicons, collect votes, fit the label model, then train and apply a classifier."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, get, lit, xxhash64, zip_with

from greenhorn.llm.batches import slice_batches, flatten_lists, offsets_to_row_indices
from greenhorn.llm.documents import repartition_if_small, select_texts
from greenhorn.llm.expressions import double_array, sigmoid, total
from greenhorn.llm.toxicity.mining import mine_terms
from greenhorn.llm.toxicity.models import UNLABELLED, LabelModel, fit_logistic
from greenhorn.llm.toxicity.voters import LEXICONS, PATTERNS, VoterEnsemble
from greenhorn.sources.scratch import Scratch

log = logging.getLogger(__name__)


def score_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    scratch: Scratch,
    *,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled_rows: int = 30_000,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Return a toxicity ``score`` from 0 to 1 for each ``doc_id``, based on its full ``text``.

    ``labels_df`` has ``doc_id`` and ``toxic`` (0 or 1) for the documents available for training, and may be empty. At
    most ``max_labelled_rows`` labels are used, to mine two extra lexicons and to supervise the label model, which is
    fitted to the votes on all documents. The classifier is trained on that model's posteriors for at most
    ``max_training_rows`` documents, labelled ones first. Both samples are drawn by a hash of the id.

    A score depends only on the text. Each input row yields one output row, including duplicates and null ids.
    Null text is treated as empty and gets the lowest score. Null labels are ignored, and conflicting labels resolve
    to toxic. Empty input returns no rows. Runtime is linear in text length.
    """
    texts_df = repartition_if_small(select_texts(docs_df))
    with Scratch(docs_df.sparkSession) as temp_dir:
        valid_labels_df = (
            labels_df.select("doc_id", "toxic")
            .dropna()
            .join(texts_df.select("doc_id"), "doc_id", "semi")
        )
        doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int") == 1).alias("toxic")
        )
        sampled_labels_df = broadcast(
            temp_dir.keep(
                _deterministic_sample(doc_labels_df, max_labelled_rows), "known_labels"
            )
        )
        mined = mine_terms(
            temp_dir.keep(
                texts_df.join(sampled_labels_df, "doc_id").drop("doc_id"),
                "labelled_texts",
            )
        )
        mined_lexicons = {
            "learnt_sure": mined.sure,
            "learnt_ambiguous": mined.ambiguous,
        }
        ensemble = VoterEnsemble(
            {**lexicons, **mined_lexicons}, patterns, mined.candidates
        )

        features_df = scratch.keep(
            _extract_votes_and_features(texts_df, ensemble), "toxicity_evidence"
        )
        label = coalesce(col("toxic").cast("int"), lit(UNLABELLED))
        examples_df = (
            features_df.join(sampled_labels_df, "doc_id", "left")
            .withColumn("label", label)
            .drop("toxic")
        )
        training_df = _deterministic_sample(
            examples_df, max_training_rows, col("label") == UNLABELLED
        )
        score = _train_classifier(
            training_df, _fit_label_model(examples_df, ensemble), ensemble
        )
    return features_df.select("doc_id", score.alias("score"))


def _deterministic_sample(df: DataFrame, size: int, *sort_keys: Column) -> DataFrame:
    """Return up to ``size`` rows, ordered deterministically by ``sort_keys``, a hash of the id, then all columns."""
    return df.orderBy(*sort_keys, xxhash64("doc_id"), *df.columns).limit(size)


def _extract_votes_and_features(
    texts_df: DataFrame, ensemble: VoterEnsemble
) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **ensemble.evidence(batch["text"])}
            )

    return texts_df.mapInArrow(
        featurize, "doc_id long, votes long, features array<int>, values array<double>"
    )


def _fit_label_model(examples_df: DataFrame, ensemble: VoterEnsemble) -> LabelModel:
    """Fit the label model. Only counts per vote pattern are collected, so the voter count bounds driver memory."""
    vote_counts = examples_df.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    model = LabelModel.fit(
        _vote_matrix(vote_counts, ensemble),
        vote_counts["count"].to_numpy(),
        vote_counts["label"].to_numpy(),
    )
    for voter, accuracy, parent in zip(
        ensemble.voters, model.accuracies(), model.parents
    ):
        log.info(
            "voter '%s' has accuracy %.3f and goes with '%s'",
            voter,
            accuracy,
            ensemble.voters[parent],
        )
    return model


def _train_classifier(
    training_df: DataFrame, label_model: LabelModel, ensemble: VoterEnsemble
) -> Column:
    """Train the classifier and return its score as a column expression over ``features`` and ``values``."""
    table = training_df.toArrow()
    posteriors = label_model.posterior(
        _vote_matrix(table, ensemble), table["label"].to_numpy()
    )
    (features, offsets), (values, _) = (
        flatten_lists(table[name].combine_chunks()) for name in ("features", "values")
    )
    weights, intercept = fit_logistic(
        offsets_to_row_indices(offsets),
        features,
        values,
        posteriors,
        ensemble.feature_count,
    )
    weights_col = double_array(weights)
    products = zip_with(
        "features", "values", lambda feature, value: get(weights_col, feature) * value
    )
    return sigmoid(total(products) + intercept)


def _vote_matrix(table: pa.Table, ensemble: VoterEnsemble) -> np.ndarray:
    return table["votes"].to_numpy()[:, None] >> np.arange(len(ensemble.voters)) & 1

"""L2-regularized linear models on log-scaled features, fitted with MLlib and applied as column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    transform,
    zip_with,
)

from greenhorn.functions.numeric import signed_exp, signed_log
from greenhorn.sources.folders import Location

# The L2 penalty is PENALTY_ROWS / row count, which stabilizes fits on small datasets. Large datasets use
# the floor: the features are strongly correlated, and without it fitting takes several times as many iterations.
PENALTY_ROWS = 5.0
PENALTY_FLOOR = 0.002
# Upper bound on the logarithm of a 64-bit score. Clipping to it keeps predictions finite for any input.
MAX_LOG_SCORE = 44.0


def _bounded_exp(score: Column) -> Column:
    return signed_exp(least(greatest(score, lit(-MAX_LOG_SCORE)), lit(MAX_LOG_SCORE)))


LINK_FUNCTIONS = {
    "identity": lambda score: score,
    "logistic": lambda score: 1 / (1 + exp(-score)),
    "signed_exp": _bounded_exp,
}


@dataclass(frozen=True)
class LinearModel:
    """A model of the form ``link(intercept + sum(weight * signed_log(feature)))``, fitted on ``train_rows`` rows."""

    link: str
    intercept: float
    weights: dict[str, float]
    train_rows: int

    def predict(self) -> Column:
        """Return a column expression that computes the prediction from the model's feature columns."""
        weights = lit(list(self.weights.values())).cast("array<double>")
        terms = zip_with(
            weights,
            _log_scale_features(list(self.weights)),
            lambda weight, value: weight * value,
        )
        return LINK_FUNCTIONS[self.link](
            aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        )

    def save(self, file: Location) -> None:
        """Write the model as JSON."""
        file.write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, file: Location) -> LinearModel:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(file.read_text()))


def fit_classifier(train: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a logistic regression on ``is_expert``. If a class is missing, predict the positive rate (0 if empty)."""
    examples = _prepare_examples(train, features, col("is_expert").cast("double"))
    row_count, positive_rate, has_both_classes = _summarize_labels(examples)
    if not has_both_classes:
        return LinearModel("identity", positive_rate, {}, row_count)
    model = LogisticRegression(
        regParam=_regularization_strength(row_count), tol=1e-4
    ).fit(examples)
    return LinearModel(
        "logistic",
        model.intercept,
        _coefficients_by_feature(model.coefficients, features),
        row_count,
    )


def fit_regression(train: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a ridge regression on the signed log of ``expert_score``. The model predicts 0 if ``train`` is empty."""
    examples = _prepare_examples(train, features, signed_log(col("expert_score")))
    row_count, label_mean, has_variance = _summarize_labels(examples)
    if not has_variance:
        return LinearModel("signed_exp", label_mean, {}, row_count)
    model = LinearRegression(regParam=_regularization_strength(row_count)).fit(examples)
    return LinearModel(
        "signed_exp",
        model.intercept,
        _coefficients_by_feature(model.coefficients, features),
        row_count,
    )


def _regularization_strength(row_count: int) -> float:
    return max(PENALTY_ROWS / row_count, PENALTY_FLOOR)


def _log_scale_features(features: Sequence[str]) -> Column:
    return transform(array(*features).cast("array<double>"), signed_log)


def _prepare_examples(
    train: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    return train.select(
        array_to_vector(_log_scale_features(features)).alias("features"),
        label.alias("label"),
    )


def _summarize_labels(examples: DataFrame) -> tuple[int, float, bool]:
    row_count, mean, has_variance = examples.agg(
        count("*"), avg("label"), F.min("label") < F.max("label")
    ).first()
    return row_count, mean or 0.0, bool(has_variance)


def _coefficients_by_feature(coefficients, features: Sequence[str]) -> dict[str, float]:
    return dict(zip(features, coefficients.toArray().tolist()))

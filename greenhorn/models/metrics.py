"""Exact model evaluation metrics that scale to any number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    sqrt,
    stddev_pop,
    try_divide,
)

from greenhorn.functions.numeric import signed_log
from greenhorn.operators.ordering import with_prefix_sum
from greenhorn.sources.scratch import Scratch


def area_under_roc(
    scored: DataFrame, keys: Sequence[str], score_col: str, scratch: Scratch
) -> DataFrame:
    """Compute ``auc`` per group: the probability that an expert scores above a non-expert, with ties counting half.

    The result is null for groups that contain only one class.
    """
    is_expert = col("is_expert")
    class_counts = scored.groupBy(*keys, score_col).agg(
        count_if(is_expert).alias("experts"), count_if(~is_expert).alias("others")
    )
    win_rate = try_divide(col("before") + col("others") / 2, "total")
    cumulative = with_prefix_sum(class_counts, keys, [score_col], "others", scratch)
    return cumulative.groupBy(*keys).agg(
        try_divide(F.sum(col("experts") * win_rate), F.sum("experts")).alias("auc")
    )


def evaluate_classifier(scored: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Compute row and expert counts, Brier score, model AUC and baseline AUC (early net votes) per ``key``."""
    unpivoted = scored.unpivot(
        [key, "is_expert"], ["probability", "sum_a_score"], "ranking", "score"
    )
    aucs = area_under_roc(unpivoted, [key, "ranking"], "score", scratch)
    aucs = aucs.groupBy(key).pivot("ranking", ["probability", "sum_a_score"]).max("auc")
    error = col("probability") - col("is_expert").cast("double")
    return (
        scored.groupBy(key)
        .agg(
            count("*").alias("rows"),
            count_if("is_expert").alias("experts"),
            avg(error**2).alias("brier"),
        )
        .join(aucs.toDF(key, "auc", "early_votes_auc"), key)
    )


def evaluate_regression(scored: DataFrame, key: str) -> DataFrame:
    """Compute the row count per ``key``, plus the RMSE and label standard deviation on the signed log scale."""
    actual = signed_log(col("expert_score"))
    error = signed_log(col("predicted_score")) - actual
    return scored.groupBy(key).agg(
        count("*").alias("rows"),
        sqrt(avg(error**2)).alias("log_rmse"),
        stddev_pop(actual).alias("log_spread"),
    )

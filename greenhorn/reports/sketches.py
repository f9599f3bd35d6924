"""Approximate aggregates using mergeable sketches, whose size does not grow with group size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from greenhorn.operators.contests import filter_complete_weeks, per_tag
from greenhorn.operators.features import (
    METRIC_COLUMNS,
    filter_on_tag,
    aggregate_active_answerers,
)
from greenhorn.settings import Settings

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
PERCENTILES = [10, 25, 50, 75, 90, 99]
# 2^15 registers give distinct counts a standard error of 0.6%.
HLL_REGISTER_BITS = 15


def estimate_answer_medians(activity: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the five answer feature medians in one pass. Each is an actual value in the group, not interpolated."""
    medians = [
        percentile_approx(column, 0.5, QUANTILE_ACCURACY).alias(f"med_a_{metric}")
        for metric, column in METRIC_COLUMNS.items()
    ]
    return aggregate_active_answerers(activity, settings, *medians)


def estimate_tag_quantiles(activity: DataFrame) -> DataFrame:
    """Estimate each metric's quantiles over a tag's on-tag answers, as ``(tag, measure, pct, answers, estimate)``."""
    estimates = percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    estimates_by_percentile = map_from_arrays(
        lit(PERCENTILES).cast("array<bigint>"), "estimates"
    )
    return (
        filter_on_tag(activity)
        .unpivot("tag", list(METRIC_COLUMNS.values()), "measure", "value")
        .groupBy("tag", "measure")
        .agg(count("*").alias("answers"), estimates.alias("estimates"))
        .select(
            "tag",
            "measure",
            "answers",
            explode(estimates_by_percentile).alias("pct", "estimate"),
        )
        .select("tag", "measure", "pct", "answers", "estimate")
    )


def estimate_distinct_answerers(entries: DataFrame, settings: Settings) -> DataFrame:
    """Estimate weekly and cumulative distinct answerers per tag from HyperLogLog sketches and their running union."""
    weekly_sketches = (
        per_tag(filter_complete_weeks(entries, settings))
        .groupBy("tag", "week")
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("user_id", HLL_REGISTER_BITS).alias("users"),
        )
    )
    cumulative_sketch = hll_union_agg("users").over(
        Window.partitionBy("tag").orderBy("week")
    )
    return weekly_sketches.select(
        "tag",
        "week",
        "entries",
        hll_sketch_estimate("users").alias("week_users"),
        hll_sketch_estimate(cumulative_sketch).alias("users_so_far"),
    )

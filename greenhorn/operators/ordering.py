"""Distributed order statistics that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, spark_partition_id

from greenhorn.session import get_shuffle_partitions
from greenhorn.sources.scratch import Scratch


def _exclusive_running_sum(
    value_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(cumulative_window) - col(value_col)


def compute_lower_median(
    df: DataFrame, keys: Sequence[str], column: str, bucket_width: float
) -> DataFrame:
    """Compute the exact lower median of a floating-point ``column`` per group, keeping the column name.

    A per-group histogram locates the bucket containing the median, so only the distinct values in that
    bucket need to be sorted. ``df`` is read twice.
    """
    bucket_keys = [*keys, "bucket"]
    bucketed = df.select(
        *keys, column, floor(col(column) / bucket_width).alias("bucket")
    )
    median_position = ceil(F.sum("count").over(Window.partitionBy(*keys)) / 2)
    median_buckets = (
        bucketed.groupBy(bucket_keys)
        .count()
        .withColumn(
            "position",
            median_position - _exclusive_running_sum("count", keys, ["bucket"]),
        )
        .filter(col("position").between(1, col("count")))
        .drop("count")
    )
    return (
        bucketed.groupBy(*bucket_keys, column)
        .count()
        .join(median_buckets, bucket_keys)
        .withColumn(
            "position",
            col("position") - _exclusive_running_sum("count", bucket_keys, [column]),
        )
        .filter(col("position").between(1, col("count")))
        .select(*keys, column)
    )


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` within each group, and the group's ``total``.

    ``order_by`` must be unique within a group. Rows are range-partitioned, and each partition's running sum
    is offset by the totals of the preceding partitions. The partitioned data is materialized because range
    boundaries are sampled, and both downstream reads must see the same partitioning.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(scratch.spark), *keys, *order_by
    )
    partitioned = scratch.keep(
        partitioned.withColumn("part", spark_partition_id()), "ranges"
    )
    partition_keys = [*keys, "part"]
    offsets = (
        partitioned.groupBy(partition_keys)
        .agg(F.sum(value_col).alias("amount"))
        .select(
            *partition_keys,
            _exclusive_running_sum("amount", keys, ["part"]).alias("offset"),
            F.sum("amount").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    prefix_sum = col("offset") + _exclusive_running_sum(
        value_col, partition_keys, order_by
    )
    return partitioned.join(offsets, partition_keys).select(
        *df.columns, prefix_sum.alias("before"), "total"
    )

"""Repartitioning for compute-heavy stages, where Spark's size-based partitioning underestimates the work."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from greenhorn.functions.tags import lookup_by_tag
from greenhorn.session import cores, get_shuffle_partitions

# With this many tasks per core, scheduling alone balances files of unequal cost.
TASK_WAVES = 4


def get_target_parallelism(rows: DataFrame) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(get_shuffle_partitions(rows.sparkSession), cores(rows.sparkSession))


def repartition_evenly(
    rows: DataFrame, key_columns: Sequence[str] = ("id",)
) -> DataFrame:
    """Repartition by a unique key, into partitions that adaptive query execution (AQE) will not coalesce."""
    return rows.repartition(get_target_parallelism(rows), *key_columns)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few files to keep all cores busy. Larger scans are not shuffled."""
    return (
        df
        if len(df.inputFiles()) >= TASK_WAVES * cores(df.sparkSession)
        else repartition_evenly(df)
    )


def dealt_to_tasks(
    rows: DataFrame, part: str, parts_per_tag: Mapping[str, int]
) -> DataFrame:
    """Repartition by a new ``task`` column, unique per tag and ``part``, a zero-based index column within each tag.

    The groups are few and expensive, so they are assigned to partitions round-robin.
    Hash partitioning would leave some partitions empty and give others several groups.
    """
    *offsets, num_groups = accumulate(parts_per_tag.values(), initial=0)
    num_partitions = min(max(num_groups, 1), get_shuffle_partitions(rows.sparkSession))
    task_id = (lookup_by_tag(dict(zip(parts_per_tag, offsets))) + col(part)).cast("int")
    return rows.withColumn("task", task_id).repartitionById(num_partitions, "task")

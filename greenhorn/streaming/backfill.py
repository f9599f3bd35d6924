"""Backfill a new streaming job by replaying historical data in several batches, called deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from greenhorn.settings import Settings
from greenhorn.sources.folders import Location
from greenhorn.streaming.job import StreamJob

DELIVERIES = 3


def in_any_order(rows: DataFrame, deliveries: int = DELIVERIES) -> DataFrame:
    """Assign a ``delivery`` number by hashing ``creation_date``, ignoring event-time order."""
    return rows.withColumn("delivery", pmod(xxhash64("creation_date"), lit(deliveries)))


def assign_deliveries_by_date(
    rows: DataFrame,
    settings: Settings,
    deliveries: int = DELIVERIES,
    date_column: str = "creation_date",
) -> DataFrame:
    """Assign a ``delivery`` number that increases with ``date_column``. Boundaries may fall mid-week."""
    day_offset = datediff(col(date_column).cast("date"), lit(settings.origin))
    total_days = 7 * (len(settings.weeks) + 1)
    return rows.withColumn(
        "delivery", greatest(floor(day_offset * deliveries / (total_days + 1)), lit(0))
    )


def assign_deliveries_by_week(
    rows: DataFrame, settings: Settings, deliveries: int = DELIVERIES
) -> DataFrame:
    """Assign a ``delivery`` number that increases with ``week``."""
    return rows.withColumn(
        "delivery", floor(col("week") * deliveries / (len(settings.weeks) + 1))
    )


def assign_deliveries_by_arrival(
    contests: DataFrame,
    arrivals: DataFrame,
    settings: Settings,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Add each contest's ``arrival_date`` and a ``delivery`` number that increases with it.

    The arrival date is the question's earliest entry in ``arrivals``, falling back to its ``creation_date``.
    """
    earliest = arrivals.groupBy(col("question_id").alias("id")).agg(
        F.min("arrival_date").alias("arrival_date")
    )
    joined = contests.join(earliest, "id", "left").withColumn(
        "arrival_date", coalesce("arrival_date", "creation_date")
    )
    assigned = assign_deliveries_by_date(joined, settings, deliveries, "arrival_date")
    return assigned.withColumn("delivery", least("delivery", lit(deliveries - 1)))


def backfill(job: StreamJob, input_dir: str, *history_dfs: DataFrame) -> None:
    """Backfill a new job from one historical DataFrame per input. It can then go live on the same ``input_dir``.

    Each DataFrame must have a ``delivery`` column. The query stops after each delivery and restarts from
    its checkpoint, as it would under a scheduler.
    """
    root = Location(job.spark, input_dir)
    staging_dirs = [root / "_waiting" / table.name for table in job.inputs]
    for table, history_df, directory in zip(
        job.inputs, history_dfs, staging_dirs, strict=True
    ):
        history_df.select(*table.columns, "delivery").write.partitionBy(
            "delivery"
        ).parquet(directory.path)

    delivery_ids = {
        int(name.partition("=")[2])
        for directory in staging_dirs
        for name in directory.names()
        if "=" in name
    }
    streams = job.read_inbox(input_dir)
    for delivery_id in sorted(delivery_ids):
        for table, directory in zip(job.inputs, staging_dirs):
            delivery_dir = directory / f"delivery={delivery_id}"
            if delivery_dir.exists():
                delivery_dir.move_to(root / table.name / f"history-{delivery_id}")
        job.catch_up(*streams)

"""Fault injection for failures the jobs must recover from: a crash at a chosen point, and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from greenhorn.sources.folders import Location


@contextmanager
def stopping_before_file(path_ending: str, writes_allowed: int = 0) -> Iterator[None]:
    """Inject a failure just before a marker or commit file ending in ``path_ending`` is written.

    The first ``writes_allowed`` matching writes succeed. The block must raise the injected error.
    """
    original_write_text = Location.write_text
    attempts = []

    def write_or_fail(file: Location, text: str) -> None:
        if file.path.endswith(path_ending):
            attempts.append(text)
            if len(attempts) > writes_allowed:
                raise InterruptedError("stopped by the test")
        original_write_text(file, text)

    with patch.object(Location, "write_text", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when their executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in list(jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)

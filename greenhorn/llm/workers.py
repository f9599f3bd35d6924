"""Broadcast models to Python workers once rather than with every task, and limit worker memory usage."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size together with its code, so that executors do not need this package.

    Each worker reuses its copy across tasks, including any state the model has built or cached.
    """
    return spark.sparkContext.broadcast(_PickleByValue(model))


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


class _PickleByValue:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._model),)

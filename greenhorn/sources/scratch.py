"""Intermediate tables materialized on shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from greenhorn.session import is_local
from greenhorn.sources.folders import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> Location:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return Location(spark, Path(tempfile.gettempdir()).as_uri())


class Scratch:
    """A unique temporary directory under the shared checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it is kept until the application ends, so that
    DataFrames built on its tables stay readable.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._name = f"greenhorn-{uuid.uuid4().hex}"

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    @cached_property
    def _root(self) -> Location:
        root = get_checkpoint_root(self.spark) / self._name
        root.make_folder()
        root.file_system.deleteOnExit(root.hadoop_path)
        return root

    def folder(self, prefix: str) -> str:
        """Return a new unique path inside the scratch directory."""
        return (self._root / f"{prefix}-{uuid.uuid4().hex[:12]}").path

    def keep(self, df: DataFrame, prefix: str) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.folder(prefix)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the scratch directory if it was created."""
        root = self.__dict__.pop("_root", None)
        if root is not None:
            root.file_system.delete(root.hadoop_path, True)
            root.file_system.cancelDeleteOnExit(root.hadoop_path)

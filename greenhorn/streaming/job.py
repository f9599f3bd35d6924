"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from greenhorn.plans.tables import Tables
from greenhorn.session import cores, narrower_shuffles
from greenhorn.sources.folders import Location
from greenhorn.sources.schemas import Table
from greenhorn.sources.versions import bind_to_settings


def read_file_stream(input_dir: Location, table: Table) -> DataFrame:
    """Stream Parquet files recursively from ``<input_dir>/<table name>`` using the table's schema.

    ``maxFileAge`` is raised because by default Spark ignores files much older than the newest one it has seen.
    """
    source_dir = input_dir / table.name
    source_dir.make_folder()
    reader = input_dir.spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.parquet(source_dir.path)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one directory.

    A new job on the same directory resumes from the checkpoint without losing or duplicating input.

    Args:
        tables: Source of the static inputs and settings.
        job_dir: A directory on shared storage used exclusively by this job.
    """

    inputs: tuple[Table, ...]

    def __init__(self, tables: Tables, job_dir: str):
        self.spark = tables.spark
        self.settings = tables.settings
        self.folder = Location(self.spark, job_dir)
        bind_to_settings(self.folder, self.settings)

    def read_inbox(self, input_dir: str) -> list[DataFrame]:
        """Return one file stream per table in ``inputs``, reading from ``<input_dir>/<table name>``."""
        return [
            read_file_stream(Location(self.spark, input_dir), table)
            for table in self.inputs
        ]

    def start(self, *streams: DataFrame, **trigger_kwargs) -> StreamingQuery:
        """Start the query on one stream per table in ``inputs``. Keyword arguments go to Spark's ``trigger``."""
        writer = self._writer(*streams).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        return (writer.trigger(**trigger_kwargs) if trigger_kwargs else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def finish(self, *streams: DataFrame) -> None:
        """Signal the end of input after catching up, so that jobs with open weeks can finalize them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a checkpoint location or trigger."""


class StatefulJob(StreamJob):
    """A job that keeps its aggregation state in Spark's state store.

    Every state partition writes files in every batch, and adaptive query execution cannot coalesce them. The
    partition count is therefore capped at two per core on the first start, after which the checkpoint fixes it.
    """

    def start(self, *streams: DataFrame, **trigger_kwargs) -> StreamingQuery:
        with narrower_shuffles(self.spark, 2 * cores(self.spark)):
            return super().start(*streams, **trigger_kwargs)


class MicroBatchJob(StreamJob):
    """A job that runs the batch operators on each micro-batch and persists its state in tables.

    This suits inputs that can arrive arbitrarily late, where no watermark could ever evict state. It also
    preserves adaptive query execution and its skew handling, which stateful queries disable.
    """

    @abstractmethod
    def apply(self, batch_id: int, *batches: DataFrame) -> None:
        """Process the new rows of each input. Must be idempotent, as Spark may replay a batch after a restart."""

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batches = [
                batch_df.filter(col("input") == table.name).select(table.columns)
                for table in self.inputs
            ]
            self.apply(batch_id, *batches)

        labeled_streams = [
            stream.select(*table.columns, lit(table.name).alias("input"))
            for table, stream in zip(self.inputs, streams, strict=True)
        ]
        combined_stream = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labeled_streams
        )
        return combined_stream.writeStream.foreachBatch(process_batch)

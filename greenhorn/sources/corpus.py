"""The six raw tables of a question-and-answer site."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from greenhorn.session import run_concurrently
from greenhorn.sources import schemas
from greenhorn.sources.folders import Location
from greenhorn.sources.schemas import Table, TableError

# Each user row is an id and a timestamp, so a broadcast hash table of this size takes about 100 MB.
MAX_BROADCAST_USERS = 2_000_000


class Corpus:
    """Raw tables stored as ``<folder>/<table>.parquet``, each a file or a directory of files.

    Tables are loaded lazily, so a job requires only the tables that it reads.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._folder = Location(spark, base_dir)

    def _path(self, table: Table) -> str:
        location = self._folder / f"{table.name}.parquet"
        if not location.exists():
            raise TableError(
                f"table {table.name} is missing: nothing at {location.path}"
            )
        return location.path

    def read(self, table: Table) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self._path(table))

    def validate(self, tables: Iterable[Table] = schemas.RAW_TABLES) -> None:
        """Raise on a missing table, a missing column or a type mismatch. Reads Parquet footers only.

        Reading with a declared schema would silently fill a missing column with nulls.
        """

        def validate_schema(table: Table) -> None:
            table.check_types(self.spark.read.parquet(self._path(table)))

        run_concurrently(self.spark, validate_schema, tables)

    @cached_property
    def users(self) -> DataFrame:
        """One row per user, with a broadcast hint if the row count is at most ``MAX_BROADCAST_USERS``.

        Broadcasting avoids a shuffle when joining posts to their authors. Above the limit, posts are shuffled
        by author and adaptive query execution splits skewed partitions.
        """
        users = self.read(schemas.USERS)
        return broadcast(users) if users.count() <= MAX_BROADCAST_USERS else users

    @cached_property
    def questions(self) -> DataFrame:
        """One row per question."""
        return self.read(schemas.QUESTIONS)

    @cached_property
    def answers(self) -> DataFrame:
        """One row per answer."""
        return self.read(schemas.ANSWERS)

    @cached_property
    def votes(self) -> DataFrame:
        """One row per vote. Identical rows are separate votes, not duplicates."""
        return self.read(schemas.VOTES)

    @cached_property
    def comments(self) -> DataFrame:
        """One row per ingested comment."""
        return self.read(schemas.COMMENTS)

    @cached_property
    def catalogue(self) -> DataFrame:
        """One row per tag, with its site-wide question count."""
        return self.read(schemas.CATALOGUE)

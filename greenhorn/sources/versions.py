"""Versioned tables with atomic, idempotent commits.

Parquet directories cannot be updated in place safely, so each version is written to its own subdirectory and
committed by creating a marker file. Retrying a committed version is a no-op, and retrying an interrupted
one overwrites its partial output. The version number is a micro-batch id or a week, so it is stable across retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from greenhorn.settings import Settings
from greenhorn.sources.folders import Location
from greenhorn.sources.ranges import IdRanges
from greenhorn.sources.schemas import Table, TableError
from greenhorn.sources.scratch import Scratch


def bind_to_settings(base_dir: Location, settings: Settings) -> None:
    """Record the settings fingerprint in ``base_dir`` on first use, and raise if later settings do not match it."""
    settings_file = base_dir / "_settings.json"
    stored_fingerprint = settings_file.read_text() if settings_file.exists() else ""
    if not stored_fingerprint:
        settings_file.write_text(settings.fingerprint)
    elif stored_fingerprint != settings.fingerprint:
        raise TableError(
            f"the tables in {base_dir.path} were begun with other settings: {stored_fingerprint}"
        )


class AppendTable:
    """A table with one Parquet directory per version and each file sorted by key. Assumes a single writer."""

    def __init__(self, spark: SparkSession, base_dir: str, table: Table):
        self.spark = spark
        self.table = table
        self._root = Location(spark, base_dir) / table.name
        self._written_here: set[int] = set()

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions in ascending order, optionally only those below ``before``."""
        committed = sorted(int(name) for name in (self._root / "_finished").names())
        return [version for version in committed if before is None or version < before]

    def append(self, df: DataFrame, version: int) -> None:
        """Write and commit ``df`` as ``version``, unless that version is already committed."""
        commit_marker = self._root / "_finished" / str(version)
        if not commit_marker.exists():
            self.table.check_types(df)
            sorted_df = (
                df.sortWithinPartitions(*self.table.key) if self.table.key else df
            )
            sorted_df.select(self.table.columns).write.mode("overwrite").parquet(
                self._path(version)
            )
            commit_marker.write_text("")
            self._written_here.add(version)

    def discard_all_but(self, num_versions: int) -> None:
        """Delete the data of all but the latest ``num_versions``. Only affects versions this instance wrote."""
        for version in self._written_here.intersection(self.versions()[:-num_versions]):
            version_dir = Location(self.spark, self._path(version))
            version_dir.file_system.delete(version_dir.hadoop_path, True)
            self._written_here.remove(version)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        paths = map(self._path, self.versions() if versions is None else versions)
        return self.spark.read.schema(self.table.ddl).parquet(*paths)

    def _path(self, version: int) -> str:
        return (self._root / f"version-{version:010d}").path


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Each version stores only the changed rows, and readers take the latest row per key. Every
    ``SNAPSHOT_EVERY``-th version is a full snapshot, which bounds the number of versions to merge. A running job
    deletes the versions it wrote once they are two snapshots old.
    """

    SNAPSHOT_EVERY = 10

    def __init__(self, spark: SparkSession, base_dir: str, table: Table):
        self.table = table
        self._key = list(table.key)
        self._log = AppendTable(
            spark,
            base_dir,
            replace(table, ddl=f"{table.ddl}, version bigint, removed boolean"),
        )

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self._log.versions(), default=None)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching ``keys``, which should be materialized."""
        versions = self._since_snapshot()
        df = self._log.read(versions)
        if keys is not None:
            if self.table.types[leading_key := self._key[0]] == "bigint":
                df = df.filter(IdRanges(keys, leading_key).cover(leading_key))
            df = df.join(keys.select(self._key), self._key, "left_semi")
        if len(versions) > 1:
            df = self._latest_per_key(df)
        return df.filter(~col("removed")).select(self.table.columns)

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in ``version``."""
        is_upserted = (col("version") == version) & ~col("removed")
        return self._log.read([version]).filter(is_upserted).select(self.table.columns)

    def upsert(
        self, df: DataFrame, version: int, remove_if: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Keys of rows matching ``remove_if`` are deleted."""
        is_removed = lit(False) if remove_if is None else remove_if
        changes = df.select(*self.table.columns, lit(version).cast("long"), is_removed)
        changes = changes.toDF(*self._log.table.columns)
        prior_versions = self._since_snapshot()
        if len(prior_versions) == self.SNAPSHOT_EVERY:
            changes = self._latest_per_key(
                changes.union(self._log.read(prior_versions))
            ).filter(~col("removed"))
        self._log.append(changes, version)
        self._log.discard_all_but(2 * self.SNAPSHOT_EVERY)

    def merge(
        self, increments: DataFrame, version: int, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Aggregate ``increments`` (one row per key) with the matching stored rows and upsert the result.

        Non-key columns are summed unless ``agg_funcs`` specifies another aggregate function for them.
        """
        versions = self._log.versions()
        if not versions:
            self.upsert(increments, version)
        elif version not in versions:
            value_columns = [
                name for name in self.table.columns if name not in self._key
            ]
            aggregates = [
                agg_funcs.get(name, F.sum)(name).alias(name) for name in value_columns
            ]
            with Scratch(self._log.spark) as scratch:
                increments = scratch.keep(
                    increments.select(self.table.columns), "increments"
                )
                combined = increments.union(self.read(keys=increments))
                self.upsert(combined.groupBy(self._key).agg(*aggregates), version)

    def _since_snapshot(self) -> list[int]:
        versions = self._log.versions()
        return versions[
            max(len(versions) - 1, 0) // self.SNAPSHOT_EVERY * self.SNAPSHOT_EVERY :
        ]

    def _latest_per_key(self, df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "version").alias(name)
            for name in df.columns
            if name not in self._key
        ]
        return df.groupBy(self._key).agg(*latest_values)

"""Parquet storage for derived tables, either unpartitioned or partitioned by question date or tag."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, left, lit, md5, regexp_replace

from greenhorn.session import bind_to_session, clone_session
from greenhorn.sources.folders import Location
from greenhorn.sources.schemas import Table, TableError

DATE_PARTITION_COLUMN = "question_date"
TAG_PARTITION_COLUMN = "tag_folder"
PARTITION_COLUMN_DDL = {
    None: "",
    "date": f", {DATE_PARTITION_COLUMN} date",
    "tag": f", {TAG_PARTITION_COLUMN} string",
}
# Each output partition has a fixed write overhead, so Spark must not coalesce small tasks while cores are idle.
SMALL_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def tag_folder(tag: Column) -> Column:
    """Return a path-safe partition value for a tag: a readable slug plus a hash to avoid collisions.

    The original tag is still stored as a data column, so it round-trips whatever characters it contains.
    """
    slug = left(regexp_replace(tag, "[^a-z0-9]+", "_"), lit(40))
    return concat(slug, lit("-"), md5(tag))


def create_partitioned_writer(df: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer partitioned by ``column``, rebalanced to distribute small partitions and split large ones."""
    df = bind_to_session(clone_session(df.sparkSession, SMALL_PARTITIONS_CONF), df)
    return df.hint("rebalance", column).write.partitionBy(column)


class TableStore:
    """Reads and writes tables under a base directory, with one subdirectory per table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = Location(spark, base_dir)

    def has(self, table: Table) -> bool:
        """Return whether the table's directory exists."""
        return (self.folder / table.name).exists()

    def replace(self, table: Table, df: DataFrame) -> None:
        """Create or overwrite the whole table."""
        self._write(table, df, "static")

    def replace_dates(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""
        self._write(table, df, "dynamic")

    def replace_tag(self, table: Table, df: DataFrame, tag: str) -> None:
        """Overwrite only the partition for ``tag`` with the matching rows of ``df``, even if there are none."""
        table.check_types(df)
        (partition_value,) = self.spark.range(1).select(tag_folder(lit(tag))).first()
        target = self.folder / table.name / f"{TAG_PARTITION_COLUMN}={partition_value}"
        df.filter(col("tag") == tag).select(table.columns).write.mode(
            "overwrite"
        ).parquet(target.path)

    def read(self, table: Table) -> DataFrame:
        """Read the whole table."""
        return self._scan(table).select(table.columns)

    def read_dates(self, table: Table, start_date: date, end_date: date) -> DataFrame:
        """Read only the partitions from ``start_date`` to ``end_date``, inclusive. Adds ``question_date``."""
        return self._scan(table).filter(
            col(DATE_PARTITION_COLUMN).between(start_date, end_date)
        )

    def read_tag(self, table: Table, tag: str) -> DataFrame:
        """Read only the partition for ``tag``."""
        return (
            self._scan(table)
            .filter(col(TAG_PARTITION_COLUMN) == tag_folder(lit(tag)))
            .select(table.columns)
        )

    def _scan(self, table: Table) -> DataFrame:
        location = self.folder / table.name
        if not location.exists():
            raise TableError(
                f"table {table.name} is missing: nothing at {location.path}"
            )
        return self.spark.read.schema(
            table.ddl + PARTITION_COLUMN_DDL[table.divided_by]
        ).parquet(location.path)

    def _write(self, table: Table, df: DataFrame, overwrite_mode: str) -> None:
        table.check_types(df)
        df = df.select(table.columns)
        if table.divided_by == "date":
            writer = create_partitioned_writer(
                df.withColumn(DATE_PARTITION_COLUMN, col("creation_date").cast("date")),
                DATE_PARTITION_COLUMN,
            )
        elif table.divided_by == "tag":
            writer = create_partitioned_writer(
                df.withColumn(TAG_PARTITION_COLUMN, tag_folder(col("tag"))),
                TAG_PARTITION_COLUMN,
            )
        else:
            writer = df.write
        writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet((self.folder / table.name).path)

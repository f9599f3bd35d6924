"""Helpers that read and prepare the operators' input: a documents table with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from greenhorn.session import cores, apply_default_conf
from greenhorn.sources.folders import Location

SMALL_BYTES_PER_CORE = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` after applying the library's default session config."""
    return apply_default_conf(spark).read.parquet(
        (Location(spark, data_dir) / f"{name}.parquet").path
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores. Larger inputs are already split by the file scan."""
    num_cores = cores(df.sparkSession)
    if not 0 < len(df.inputFiles()) < num_cores:
        return df
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(num_cores, "doc_id")
        if estimated_bytes <= SMALL_BYTES_PER_CORE * num_cores
        else df
    )

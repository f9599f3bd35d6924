"""Filter documents by an operator's verdicts, preserving all document columns.

Verdicts are matched on ``doc_id`` using null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    to_json,
)

from greenhorn.llm.joins import filter_by_ids


def drop_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop all rows whose ID has a materialized verdict with ``kept`` set to false."""
    return filter_by_ids(docs, verdicts.filter(~col("kept")), "anti")


def keep_representatives(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Keep IDs that have a materialized verdict with ``kept`` set to true, deduplicating rows by ID and text."""
    id_flags = verdicts.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), (count("*") > 1).alias("repeated")
    )
    unique_docs = filter_by_ids(
        docs, id_flags.filter(~col("kept") | col("repeated")), "anti"
    )
    duplicate_ids = id_flags.filter(col("kept") & col("repeated"))
    if not duplicate_ids.count():
        return unique_docs
    duplicate_rows = filter_by_ids(docs, duplicate_ids, "semi").select(
        struct("*").alias("row")
    )
    dedup_window = Window.partitionBy(
        "row.doc_id", coalesce("row.text", lit(""))
    ).orderBy(to_json("row"))
    deduped_rows = duplicate_rows.withColumn(
        "copy", row_number().over(dedup_window)
    ).filter(col("copy") == 1)
    return unique_docs.union(deduped_rows.select("row.*"))

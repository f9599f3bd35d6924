"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage reads the output of the previous one. Every stage except the last preserves the input columns. A null text
is treated as empty, and empty input produces empty output. Keep/drop decisions apply per ``doc_id``, with null treated
as a regular id: the filters drop all rows for an id if any of them is rejected, and deduplication keeps one row when
several have the same id and text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from greenhorn.llm.documents import read_table
from greenhorn.llm.exact_dedup import duplicate_groups
from greenhorn.llm.jaccard import near_duplicate_groups
from greenhorn.llm.quality import score_quality
from greenhorn.llm.queries import piece_checksums, toxicity_verdicts
from greenhorn.llm.selection import keep_representatives, drop_rejected
from greenhorn.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    predictions = toxicity_verdicts(docs, read_table(spark, sf_dir, "labels"))
    return drop_rejected(docs, predictions.withColumn("kept", col("predicted") == 0))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or scored by the quality rules as likely low quality."""
    return drop_rejected(docs, score_quality(docs, Scratch(spark)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return keep_representatives(
        docs, duplicate_groups(docs, Scratch(spark), keep="largest")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (80% overlap of five-word shingles)."""
    groups = near_duplicate_groups(docs, Scratch(spark))
    return keep_representatives(
        docs, groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack lexically similar documents into sequences. Returns one row per document piece."""
    return piece_checksums(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet under the session's checkpoint directory and deleted once the next
    stage has finished with it.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = Scratch(spark)
    for name, stage in STAGES:
        with previous_scratch:
            current_scratch = Scratch(spark)
            docs = current_scratch.keep(stage(spark, docs, sf_dir), name)
        previous_scratch = current_scratch
    return docs

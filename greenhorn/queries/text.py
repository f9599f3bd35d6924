"""Text extraction and text metrics for answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenhorn.operators import quality
from greenhorn.operators.partitioning import repartition_small_scan
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.settings import Settings
from greenhorn.sources.corpus import Corpus
from greenhorn.sources.schemas import CONTENT_QUALITY


def answer_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each answer's HTML to lowercase plain text, stripping code, links, quotations, markup and punctuation."""
    return quality.extract_plain_text(
        repartition_small_scan(Corpus(spark, data_dir).answers)
    )


def answer_word_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and relative frequency of each word in each answer."""
    return quality.compute_word_frequencies(
        repartition_small_scan(Corpus(spark, data_dir).answers)
    )


def content_quality(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build and store the word entropy, word count and vocabulary size of each early answer."""
    return Tables.open(spark, data_dir, settings).stored(CONTENT_QUALITY, store_dir)

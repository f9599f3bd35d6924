"""Data quality checks on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenhorn.reports import audits
from greenhorn.session import apply_default_conf
from greenhorn.sources.corpus import Corpus


def corpus_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the six raw tables against their declared schemas, and count rows and nulls per column."""
    corpus = Corpus(spark, data_dir)
    corpus.validate()
    return audits.count_nulls(corpus)


def corpus_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that jobs would silently drop or misinterpret, by type of integrity violation."""
    return audits.audit_referential_integrity(
        Corpus(apply_default_conf(spark), data_dir)
    )


def tag_catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tag catalogue with the questions. Catalogue counts determine the top and frequent tags."""
    corpus = Corpus(spark, data_dir)
    return audits.audit_catalogue(corpus.questions, corpus.catalogue)

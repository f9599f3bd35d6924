"""Data quality checks on the raw tables, to review before a pipeline run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    try_divide,
    when,
)

from greenhorn.functions.tags import split_tags
from greenhorn.operators.posts import comments_as_posts
from greenhorn.sources.corpus import Corpus
from greenhorn.sources.schemas import RAW_TABLES, Table


def _count_failures(
    df: DataFrame, checks: dict[str, Column], weight_col: str | None = None
) -> DataFrame:
    """Compute ``(check_name, table_rows, failed_rows)`` in one pass.

    For pre-aggregated input, ``weight_col`` holds the number of raw rows that each row represents.
    """
    weight = col(weight_col) if weight_col else lit(1)

    def weighted_count(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, weight)), lit(0))

    failure_counts = create_map(
        *[
            expr
            for name, is_failure in checks.items()
            for expr in (lit(name), weighted_count(is_failure))
        ]
    )
    return (
        df.agg(
            weighted_count(lit(True)).alias("table_rows"),
            failure_counts.alias("failures"),
        )
        .select("table_rows", explode("failures").alias("check_name", "failed_rows"))
        .select("check_name", "table_rows", "failed_rows")
    )


def count_nulls(corpus: Corpus) -> DataFrame:
    """Return ``(table_name, column_name, row_count, null_count)`` for every column that the jobs use."""

    def profile_table(table: Table) -> DataFrame:
        null_counts = _count_failures(
            corpus.read(table), {name: col(name).isNull() for name in table.columns}
        )
        return null_counts.select(lit(table.name), "*").toDF(
            "table_name", "column_name", "row_count", "null_count"
        )

    return reduce(DataFrame.unionByName, map(profile_table, RAW_TABLES))


def audit_referential_integrity(corpus: Corpus) -> DataFrame:
    """Count rows with broken foreign keys, inconsistent timestamps or stale counters.

    Votes, comments and answers per question are pre-aggregated by join key, so a hot post or user
    contributes a single row and does not skew the join.
    """
    users = corpus.users.select(
        col("id").alias("owner_user_id"), col("creation_date").alias("signup")
    )
    is_user_missing = col("signup").isNull()
    created_at = col("creation_date")

    question_dates = corpus.questions.select(
        col("id").alias("parent_id"), created_at.alias("asked")
    )
    answer_failures = _count_failures(
        corpus.answers.join(question_dates, "parent_id", "left").join(
            users, "owner_user_id", "left"
        ),
        {
            "answer_without_question": col("asked").isNull(),
            "answer_without_user": is_user_missing,
            "answer_before_signup": created_at < col("signup"),
            "answer_before_question": created_at < col("asked"),
        },
    )

    answer_counts = corpus.answers.groupBy(col("parent_id").alias("id")).agg(
        count("*").alias("found")
    )
    answer_parents = corpus.answers.select(
        col("id").alias("answer_id"), col("parent_id").alias("answers_to")
    )
    question_failures = _count_failures(
        corpus.questions.join(answer_counts, "id", "left")
        .join(users, "owner_user_id", "left")
        .join(
            answer_parents,
            coalesce("accepted_answer_id", "id") == col("answer_id"),
            "left",
        ),
        {
            "question_without_user": is_user_missing,
            "question_bad_accept": col("accepted_answer_id").isNotNull()
            & ~col("answers_to").eqNullSafe(col("id")),
            "question_stale_count": ~col("answer_count").eqNullSafe(
                coalesce("found", lit(0))
            ),
        },
    )

    comment_counts = comments_as_posts(corpus.comments).groupBy("owner_user_id").count()
    comment_failures = _count_failures(
        comment_counts.join(users, "owner_user_id", "left"),
        {"comment_without_user": is_user_missing},
        "count",
    )

    post_ids = (
        corpus.questions.select("id").union(corpus.answers.select("id")).distinct()
    )
    vote_counts = (
        corpus.votes.groupBy("post_id")
        .count()
        .join(post_ids, col("post_id") == col("id"), "left")
    )
    vote_failures = _count_failures(
        vote_counts, {"vote_without_post": col("id").isNull()}, "count"
    )
    return reduce(
        DataFrame.unionByName,
        [answer_failures, question_failures, comment_failures, vote_failures],
    )


def audit_catalogue(questions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reconcile each tag's catalogue count with the actual number of questions that have the tag."""
    tag_counts = (
        questions.select(explode(split_tags("tags")).alias("tag"))
        .groupBy("tag")
        .count()
    )
    catalogue_count = col("catalogue_count")
    question_count = col("question_count")
    status = (
        when(catalogue_count.isNull(), "unlisted")
        .when(catalogue_count == question_count, "current")
        .when(question_count == 0, "unused")
        .otherwise("differs")
    )
    return (
        catalogue.select(
            col("tag_name").alias("tag"), col("count").alias("catalogue_count")
        )
        .join(tag_counts.withColumnRenamed("count", "question_count"), "tag", "full")
        .fillna(0, "question_count")
        .withColumns(
            {
                "self_weight": when(
                    catalogue_count > 0, try_divide(question_count, catalogue_count)
                ),
                "status": status,
            }
        )
    )

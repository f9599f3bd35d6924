"""Text features of answers. Words are never shuffled: each body is processed within its partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from greenhorn.functions import text
from greenhorn.functions.arrays import with_pushdown_barrier
from greenhorn.operators.partitioning import repartition_evenly
from greenhorn.operators.scores import filter_candidate_answers, select_observed_answers
from greenhorn.settings import Settings


def select_early_answer_bodies(
    answers: DataFrame, users: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``(id, body)`` for answers from the observation period.

    Answers are selected using only the narrow columns. The bodies, which account for most of the data and compute,
    are then shuffled once by answer id, which avoids skew by author or month.
    """
    early_ids = select_observed_answers(
        answers, users, settings, settings.period_days
    ).select("id")
    bodies = filter_candidate_answers(answers, settings, settings.period_days).select(
        "id", "body"
    )
    # The hint makes the ids the build side of a hash join, so the bodies are neither sorted nor broadcast.
    return repartition_evenly(bodies).join(early_ids.hint("shuffle_hash"), "id")


def extract_plain_text(answers: DataFrame) -> DataFrame:
    """Return ``(id, plain_text)`` for every answer."""
    return answers.select("id", text.plain_text(col("body")).alias("plain_text"))


def compute_word_frequencies(answers: DataFrame) -> DataFrame:
    """Return ``(id, word, cnt, freq)`` for every distinct word of every answer."""
    return answers.select("id", inline(text.word_counts(col("body"))))


def content_quality(answers: DataFrame) -> DataFrame:
    """Return ``(id, entropy, word_cnt, body_len)`` for answers with at least one word."""
    word_stats = answers.select(
        "id", with_pushdown_barrier(text.word_statistics(col("body"))).alias("measures")
    )
    return word_stats.select("id", "measures.*").filter(col("word_cnt") > 0)

"""Reports on contest volume, look-ahead bias and acceptance by rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    try_divide,
    when,
)

from greenhorn.functions.dates import complete_weeks, week_index, week_start
from greenhorn.functions.numeric import sum_where
from greenhorn.operators.contests import (
    join_contest_votes,
    filter_complete_weeks,
    per_tag,
    join_question_columns,
)
from greenhorn.operators.scores import with_judge_week
from greenhorn.settings import Settings

TAG_WEEK_KEY = ["tag", "week"]


def compute_weekly_volume(
    top_tags: DataFrame,
    entries: DataFrame,
    decided_questions: DataFrame,
    cohort: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count contests, entries, acceptances and users due for evaluation per tag and complete week."""
    start_date = week_start("week", settings)
    calendar = top_tags.select(
        "tag", explode(complete_weeks(settings)).alias("week")
    ).withColumns({"week_start": start_date, "week_end": date_add(start_date, 6)})
    entry_counts = entries.groupBy(col("question_id").alias("id")).count()
    contest_counts = (
        per_tag(
            filter_complete_weeks(decided_questions, settings).join(entry_counts, "id")
        )
        .groupBy(TAG_WEEK_KEY)
        .agg(
            count("*").alias("contests"),
            F.sum("count").alias("entries"),
            count("accept_id").alias("accepted"),
        )
    )
    cohort_counts = (
        with_judge_week(cohort, settings)
        .groupBy(TAG_WEEK_KEY)
        .agg(count("*").alias("users_judged"))
    )
    return (
        calendar.join(contest_counts, TAG_WEEK_KEY, "left")
        .join(cohort_counts, TAG_WEEK_KEY, "left")
        .fillna(0)
    )


def measure_lookahead(
    entries: DataFrame, votes: DataFrame, settings: Settings
) -> DataFrame:
    """Count contest entries and votes per tag and week, both in total and after the week ended.

    A contest is assigned to its question's week, so later entries and votes leak into that week's standings snapshot.
    """

    def is_after_week(time_col: str) -> Column:
        return week_index(time_col, settings) > col("week")

    entry_votes = (
        join_contest_votes(filter_complete_weeks(entries, settings), votes, settings)
        .groupBy("answer_id", "tags", "week", "posted")
        .agg(
            F.sum("ballots").alias("votes"),
            sum_where(is_after_week("voted"), "ballots").alias("later_votes"),
        )
    )
    return (
        per_tag(entry_votes)
        .groupBy(TAG_WEEK_KEY)
        .agg(
            count("*").alias("entries"),
            count_if(is_after_week("posted")).alias("later_entries"),
            coalesce(F.sum("votes"), lit(0)).alias("votes"),
            F.sum("later_votes").alias("later_votes"),
        )
        .withColumn("later_vote_share", try_divide("later_votes", "votes"))
    )


def acceptance_by_rank(
    ranked_entries: DataFrame, decided_questions: DataFrame
) -> DataFrame:
    """Compute the distribution of the accepted answerer's rank per tag. Rank 0 means they have no entry."""
    contested_entries = join_question_columns(
        ranked_entries.filter(col("entries") > 1), decided_questions, "accept_id"
    )
    best_accepted_rank = F.min(when(col("user_id") == col("accept_id"), col("rank")))
    accepted_ranks = (
        contested_entries.filter(col("accept_id").isNotNull())
        .groupBy("question_id", "tags")
        .agg(coalesce(best_accepted_rank, lit(0)).alias("accepted_rank"))
    )
    return (
        per_tag(accepted_ranks)
        .groupBy("tag", "accepted_rank")
        .agg(count("*").alias("contests"))
        .withColumn(
            "share", col("contests") / F.sum("contests").over(Window.partitionBy("tag"))
        )
    )

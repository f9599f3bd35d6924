"""Point-in-time weekly contest rankings, for computing standings without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lead,
    lit,
    struct,
)

from greenhorn.functions.dates import is_complete_week, week_index
from greenhorn.functions.numeric import coalesce_zero, sum_where
from greenhorn.operators.contests import (
    join_contest_votes,
    filter_complete_weeks,
    with_rank,
)
from greenhorn.operators.scores import with_judge_week
from greenhorn.settings import Settings
from greenhorn.sources.scratch import Scratch


def build_point_in_time_rankings(
    entries: DataFrame, daily_votes: DataFrame, settings: Settings, scratch: Scratch
) -> DataFrame:
    """Return the ranked entries of every contest snapshot, each valid from ``week`` through ``until``.

    A contest is re-ranked only in weeks when it received an answer or a vote, using the data available by then.
    """
    entry_keys = ["question_id", "tags", "answer_id", "user_id", "posted"]
    entry_week = greatest("week", week_index("posted", settings))
    vote_event = struct(
        greatest(entry_week, week_index("voted", settings)).alias("since"),
        coalesce_zero("net"),
    )
    event_cols = inline(
        array(
            struct(entry_week.alias("since"), lit(0).cast("long").alias("net")),
            vote_event,
        )
    )
    events = join_contest_votes(
        filter_complete_weeks(entries, settings), daily_votes, settings
    ).select(*entry_keys, event_cols)
    deltas = (
        events.filter(is_complete_week("since", settings))
        .groupBy(*entry_keys, "since")
        .agg(F.sum("net").alias("net"))
    )
    deltas = scratch.keep(deltas, "contest_changes")

    next_change_week = lead("week").over(
        Window.partitionBy("question_id").orderBy("week")
    )
    snapshots = deltas.select("question_id", col("since").alias("week")).distinct()
    snapshots = snapshots.withColumn(
        "until", coalesce(next_change_week - 1, lit(settings.last_week))
    )
    deltas_to_date = deltas.join(snapshots, "question_id").filter(
        col("since") <= col("week")
    )
    scored = scratch.keep(
        deltas_to_date.groupBy(*entry_keys, "week", "until").agg(
            F.sum("net").alias("score")
        ),
        "past_scores",
    )
    keyed_by_snapshot = scored.withColumn("question_id", struct("question_id", "week"))
    return scratch.keep(
        with_rank(keyed_by_snapshot).withColumn(
            "question_id", col("question_id.question_id")
        ),
        "past_ranks",
    )


def count_wins_and_losses(
    rankings: DataFrame, cohort: DataFrame, settings: Settings
) -> DataFrame:
    """Count each cohort user's pairwise wins and losses per tag, using the rankings as of their evaluation week."""
    snapshot_keys = ["question_id", "week"]
    rank_keys = ["question_id", "week", "rank"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(snapshot_keys).orderBy("rank")
    )
    rank_counts = (
        rankings.groupBy(*rank_keys, "entries")
        .count()
        .withColumn("through", cumulative_count)
    )
    rank_counts = rank_counts.selectExpr(
        *rank_keys, "entries - through AS worse", "through - count AS better"
    )
    entries = rankings.join(rank_counts, rank_keys).withColumn("tag", explode("tags"))
    interval_counts = entries.groupBy(
        "tag", "user_id", col("week").alias("since"), "until"
    ).agg(F.sum("worse").alias("worse"), F.sum("better").alias("better"))
    in_interval = col("week").between(col("since"), col("until"))
    by_user = (
        with_judge_week(cohort, settings)
        .join(interval_counts, ["tag", "user_id"], "left")
        .groupBy("tag", "user_id")
    )
    return by_user.agg(
        sum_where(in_interval, "worse").alias("wins"),
        sum_where(in_interval, "better").alias("losses"),
    )

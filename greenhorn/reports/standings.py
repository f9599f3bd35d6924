"""Leaderboards and reliability diagnostics for PageRank and skill ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, every, lit, row_number

from greenhorn.functions.dates import is_complete_week
from greenhorn.functions.numeric import correlation
from greenhorn.operators.scores import is_expert, with_judge_week
from greenhorn.operators.skill.ratings import conservative_skill
from greenhorn.settings import Settings


def standing_leaders(
    pageranks: DataFrame, skills: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each tag's top ``top_n`` users by scaled PageRank and by final conservative skill.

    Spark applies the top-N limit within each partition before the shuffle, so no task sorts a whole tag.
    """
    pagerank_scores = pageranks.select(
        "tag",
        lit("pagerank").alias("measure"),
        "user_id",
        col("scaled").alias("standing"),
    )
    skill_scores = skills.select("tag", lit("skill"), "user_id", conservative_skill())
    rank = row_number().over(
        Window.partitionBy("tag", "measure").orderBy(desc("standing"), "user_id")
    )
    leaders = (
        pagerank_scores.union(skill_scores)
        .withColumn("place", rank)
        .filter(col("place") <= top_n)
    )
    return leaders.select(
        "tag", "measure", col("place").cast("long"), "user_id", "standing"
    )


def compute_standing_agreement(
    pageranks: DataFrame, skills: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Compute pairwise correlations between the PageRank snapshot, skill snapshot and expert label per tag."""
    expert_label = is_expert("score600", settings).cast("double").alias("expert")
    return (
        with_judge_week(pageranks, settings)
        .filter(is_complete_week("week", settings))
        .join(skills.select("tag", "user_id", "ts"), ["tag", "user_id"])
        .join(
            labels.select("tag", col("owner_user_id").alias("user_id"), expert_label),
            ["tag", "user_id"],
        )
        .groupBy("tag")
        .agg(
            count("*").alias("users"),
            correlation("pagerank", "ts").alias("corr_pgr_trs"),
            correlation("pagerank", "expert").alias("corr_pgr_expert"),
            correlation("ts", "expert").alias("corr_trs_expert"),
        )
    )


def summarize_convergence(pageranks: DataFrame) -> DataFrame:
    """Return the node count, iteration count, convergence flag and total PageRank for each weekly graph."""
    return pageranks.groupBy("tag", "week").agg(
        count("*").alias("nodes"),
        F.max("rounds").alias("rounds"),
        every("converged").alias("converged"),
        F.sum("pagerank").alias("total_rank"),
    )


def compute_replay_drift(
    reference_ranks: DataFrame, replayed_ranks: DataFrame
) -> DataFrame:
    """Compute the mean and maximum difference between two PageRank snapshots per tag, over ranked users."""
    joined_ranks = reference_ranks.join(
        replayed_ranks.select("tag", "user_id", col("pagerank").alias("carried")),
        ["tag", "user_id"],
    )
    abs_diff = F.abs(col("carried") - col("pagerank"))
    return (
        joined_ranks.filter(col("pagerank") > 0)
        .groupBy("tag")
        .agg(
            count("*").alias("ranked_users"),
            avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
            F.max(abs_diff / col("pagerank")).alias("max_relative_gap"),
        )
    )

"""Filters and joins on raw posts and votes, shared across jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from greenhorn.functions.dates import elapsed_days, start_of_day

# Values of vote_type_id.
ACCEPT, UP, DOWN = 1, 2, 3


def exclude_community_owned(posts: DataFrame) -> DataFrame:
    """Return posts that are not community-owned."""
    return posts.filter(col("community_owned_date").isNull())


def filter_created_by_cutoff(
    df: DataFrame, cutoff: date, offset_days: int = 0
) -> DataFrame:
    """Keep rows created by the start of ``cutoff`` plus ``offset_days``. The filter is pushed down to Parquet."""
    return df.filter(col("creation_date") <= start_of_day(cutoff, offset_days))


def comments_as_posts(comments: DataFrame) -> DataFrame:
    """Rename the comment author column to match the posts schema."""
    return comments.withColumnRenamed("user_id", "owner_user_id")


def with_signup(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Add the author's ``signup`` time, dropping posts whose author is not in ``users``.

    Both sides feed the join directly from their scans, the plan shape that adaptive query execution
    needs to split the skewed partition of a very active author.
    """
    signups = users.select(
        col("id").alias("owner_user_id"), col("creation_date").alias("signup")
    )
    return posts.join(signups, "owner_user_id")


def filter_within_days_of_signup(
    posts: DataFrame, users: DataFrame, days: int
) -> DataFrame:
    """Keep posts written 0 to ``days`` days after their author's ``signup``, adding the elapsed days as ``span``."""
    with_span = with_signup(posts, users).withColumn(
        "span", elapsed_days("signup", "creation_date")
    )
    return with_span.filter(col("span").between(0, days))


def aggregate_daily_votes(votes: DataFrame) -> DataFrame:
    """Aggregate votes by ``post_id`` and ``voted`` time into ``net``, ``ballots`` (up plus down) and ``accepts``.

    Vote timestamps have daily granularity, so this map-side aggregation reduces even a post with a third
    of all votes to one row per day before any join.
    """
    vote_type = col("vote_type_id")
    return (
        votes.filter(vote_type.between(ACCEPT, DOWN))
        .groupBy("post_id", col("creation_date").alias("voted"))
        .agg(
            F.sum(
                when(vote_type == UP, 1).when(vote_type == DOWN, -1).otherwise(0)
            ).alias("net"),
            count_if(vote_type != ACCEPT).alias("ballots"),
            count_if(vote_type == ACCEPT).alias("accepts"),
        )
    )


def with_votes(
    posts: DataFrame, daily_votes: DataFrame, *, post: str, anchor: str, days: int
) -> DataFrame:
    """Left-join posts to the :func:`aggregate_daily_votes` rows whose ``day`` since ``anchor`` is 0 to ``days``.

    A post with no matching votes keeps one row, with null vote counts and a null ``day``.
    """
    day = elapsed_days(anchor, "voted")
    join_condition = (col(post) == col("post_id")) & day.between(0, days)
    return posts.join(daily_votes, join_condition, "left").withColumn("day", day)


def filter_voted(post_votes: DataFrame) -> DataFrame:
    """Keep the rows of :func:`with_votes` that have votes. Spark then plans an inner join."""
    return post_votes.filter(col("voted").isNotNull())

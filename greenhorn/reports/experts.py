"""Reports on expert labels, time to reach expert status, and the effect of the cohort filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from greenhorn.functions.numeric import correlation, integer_median, sum_where
from greenhorn.operators.features import (
    FEATURES,
    TAG_USER_KEY,
    filter_on_tag,
    with_label,
)
from greenhorn.operators.posts import filter_voted
from greenhorn.operators.scores import cohort_votes, is_expert, net_votes_through
from greenhorn.settings import Settings


def cohort_funnel(
    top_tags: DataFrame,
    tagged_answers: DataFrame,
    labels: DataFrame,
    selected_users: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count answerers, labelled users and selected users per tag, with expert counts for the last two stages."""
    answerer_counts = tagged_answers.groupBy("tag").agg(
        count_distinct("owner_user_id").alias("answerers")
    )
    labelled_counts = labels.groupBy("tag").agg(
        count("*").alias("labelled"),
        count_if(is_expert("score600", settings)).alias("labelled_experts"),
    )
    selected_counts = selected_users.groupBy("tag").agg(
        count("*").alias("in_dataset"), count_if("is_expert").alias("dataset_experts")
    )
    return (
        top_tags.select("tag")
        .join(answerer_counts, "tag", "left")
        .join(labelled_counts, "tag", "left")
        .join(selected_counts, "tag", "left")
        .fillna(0)
        .withColumn(
            "expert_coverage", try_divide("dataset_experts", "labelled_experts")
        )
    )


def compute_rate_by_signup_month(labels: DataFrame, settings: Settings) -> DataFrame:
    """Compute score statistics and the expert rate per tag and signup month."""
    expert_count = count_if(is_expert("score600", settings))
    return labels.groupBy(
        "tag", trunc(col("creation_date").cast("date"), "month").alias("signup_month")
    ).agg(
        count("*").alias("users"),
        expert_count.alias("experts"),
        (expert_count / count("*")).alias("expert_rate"),
        avg("score600").alias("mean_score"),
        integer_median("score600").alias("median_score"),
    )


def compute_days_to_expert(
    tagged_answers: DataFrame, votes: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the days from signup until a user's running score in a tag first reached the expert threshold.

    Votes are pre-aggregated by day, so each window partition has at most one row per day of the label horizon.
    """
    daily_votes = (
        filter_voted(cohort_votes(tagged_answers, votes, settings))
        .groupBy("tag", col("owner_user_id").alias("user_id"), "day")
        .agg(F.sum("net").alias("net"))
    )
    return (
        daily_votes.withColumn(
            "running",
            F.sum("net").over(Window.partitionBy("tag", "user_id").orderBy("day")),
        )
        .groupBy("tag", "user_id")
        .agg(
            F.min(when(is_expert("running", settings), col("day"))).alias("first_day"),
            F.max("running").alias("peak_score"),
            F.sum("net").alias("score600"),
        )
        .filter(col("first_day").isNotNull())
        .withColumn("within_period", col("first_day") <= settings.period_days)
    )


def compute_tag_overlap(labels: DataFrame, settings: Settings) -> DataFrame:
    """Count the labelled users and experts shared by each pair of tags.

    Users are pre-aggregated by their combination of top tags, so tag pairs are generated once per combination
    rather than once per user.
    """
    label = struct("tag", is_expert("score600", settings).alias("expert"))
    user_labels = labels.groupBy("owner_user_id").agg(
        sort_array(collect_list(label)).alias("labels")
    )
    is_expert_in_both = col("expert_a") & col("expert_b")
    overlap = (
        user_labels.groupBy("labels")
        .count()
        .select("*", inline("labels").alias("tag_a", "expert_a"))
        .select("*", inline("labels").alias("tag_b", "expert_b"))
        .filter(col("tag_a") < col("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(
            F.sum("count").alias("shared_users"),
            sum_where(is_expert_in_both, "count").alias("shared_experts"),
        )
    )
    expert_counts = labels.groupBy("tag").agg(count_if(is_expert("score600", settings)))
    union_size = col("experts_a") + col("experts_b") - col("shared_experts")
    return (
        overlap.join(expert_counts.toDF("tag_a", "experts_a"), "tag_a")
        .join(expert_counts.toDF("tag_b", "experts_b"), "tag_b")
        .select(
            *overlap.columns, try_divide("shared_experts", union_size).alias("jaccard")
        )
    )


def profile_features(dataset: DataFrame, settings: Settings) -> DataFrame:
    """Compute the expert mean, non-expert mean and label correlation per tag and feature."""
    is_expert_row = col("expert") == 1
    value = col("value")
    return (
        dataset.withColumn("expert", is_expert("expert_score", settings).cast("double"))
        .unpivot(["tag", "expert"], FEATURES, "feature", "value")
        .groupBy("tag", "feature")
        .agg(
            avg(when(is_expert_row, value)).alias("mean_expert"),
            avg(when(~is_expert_row, value)).alias("mean_other"),
            correlation("value", "expert").alias("correlation"),
        )
    )


def period_scores(periods: Sequence[int], settings: Settings) -> Column:
    """Build a single-pass aggregate over cohort votes that gives an answer's net votes within each of ``periods``."""
    if max(periods) > settings.period_days:
        raise ValueError(
            f"periods cannot exceed the observation period of {settings.period_days} days"
        )
    return array(*map(net_votes_through, periods)).alias("period_scores")


def sweep_observation_periods(
    activity: DataFrame, labels: DataFrame, periods: Sequence[int], settings: Settings
) -> DataFrame:
    """Compute three answer features for shorter observation periods, from answers with :func:`period_scores`."""
    period_features = (
        filter_on_tag(activity)
        .select(
            "*",
            posexplode(lit(list(periods)).cast("array<bigint>")).alias(
                "index", "period_days"
            ),
        )
        .filter(col("span") <= col("period_days"))
        .groupBy("period_days", *TAG_USER_KEY)
        .agg(
            count("*").alias("cnt_a"),
            F.sum(get("period_scores", "index")).alias("sum_a_score"),
            avg("cont_entropy").alias("avg_a_entro"),
        )
        .filter(col("cnt_a") >= settings.min_answers)
    )
    columns = [
        "period_days",
        "tag",
        "id",
        "cnt_a",
        "sum_a_score",
        "avg_a_entro",
        "expert_score",
    ]
    return with_label(period_features, labels).select(columns)

"""Features of users' early activity, aggregated per top tag, and the training table built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit
from pyspark.sql.types import StructType

from greenhorn.functions.numeric import integer_median
from greenhorn.operators.ordering import compute_lower_median
from greenhorn.operators.posts import filter_within_days_of_signup
from greenhorn.operators.scores import is_expert
from greenhorn.settings import Settings
from greenhorn.sources.schemas import EXPERT_DATASET

TAG_USER_KEY = ["tag", "owner_user_id"]
TEXT_METRICS = ["cont_entropy", "cont_cnt", "cont_len"]
ACTIVITY_COLUMNS = [
    "tag",
    "id",
    "owner_user_id",
    "score",
    "acception",
    *TEXT_METRICS,
    "span",
    "weight",
]

# Maps each answer metric's feature name suffix to its column in the activity table.
METRIC_COLUMNS = {
    "score": "score",
    "span": "span",
    "entro": "cont_entropy",
    "cnt": "cont_cnt",
    "len": "cont_len",
}
ANSWER_FEATURES = ["cnt_a"] + [
    f"{statistic}_a_{metric}"
    for metric in METRIC_COLUMNS
    for statistic in ("avg", "max", "sum", "med")
]
RELATED_FEATURES = ["cnt_t", "sum_t_score", "max_t_score", "sum_t_span", "max_t_span"]
QUESTION_COMMENT_FEATURES = [
    "cnt_q",
    "sum_q_span",
    "max_q_span",
    "cnt_c",
    "sum_c_span",
    "max_c_span",
]
STANDING_FEATURES = ["val_u_pgr", "val_u_trs"]
FEATURES = [
    name for name in EXPERT_DATASET.columns if name not in ("tag", "id", "expert_score")
]

# Text entropy is always below 32 bits, so a user's histogram has at most 2^19 buckets.
ENTROPY_BUCKET_WIDTH = 2.0**-14


def related_answers(early_answers: DataFrame, related_tags: DataFrame) -> DataFrame:
    """Return one row per early answer and top ``tag`` related to its question, with the relatedness ``weight``."""
    return early_answers.join(
        related_tags.withColumnRenamed("id", "parent_id"), "parent_id"
    ).drop("parent_id")


def with_text_metrics(answers: DataFrame, text_metrics: DataFrame) -> DataFrame:
    """Add ``cont_entropy``, ``cont_cnt`` and ``cont_len``. Answers with no words are treated as one-word texts."""
    return answers.join(text_metrics, "id", "left").select(
        *answers.columns,
        coalesce("entropy", lit(0.0)).alias("cont_entropy"),
        coalesce("word_cnt", lit(1)).alias("cont_cnt"),
        coalesce("body_len", lit(1)).alias("cont_len"),
    )


def filter_labelled_users(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the rows whose ``(tag, owner_user_id)`` has a label."""
    return df.join(labels, TAG_USER_KEY, "left_semi").select(df.columns)


def filter_on_tag(activity: DataFrame) -> DataFrame:
    """Keep the answers whose question has a weight of 1 for the tag."""
    return activity.filter(col("weight") == 1.0)


def aggregate_active_answerers(
    activity: DataFrame, settings: Settings, *aggregates: Column
) -> DataFrame:
    """Compute ``cnt_a`` and ``aggregates`` per tag and user with at least ``min_answers`` on-tag answers."""
    aggregated = (
        filter_on_tag(activity)
        .groupBy(TAG_USER_KEY)
        .agg(count("*").alias("cnt_a"), *aggregates)
    )
    return aggregated.filter(col("cnt_a") >= settings.min_answers)


def compute_answer_features(activity: DataFrame, settings: Settings) -> DataFrame:
    """Compute the on-tag answer count and the mean, maximum, sum and exact lower median of each metric.

    ``activity`` is read several times, so it should be materialized.
    """
    aggregates = [
        agg_func(column).alias(f"{prefix}_a_{metric}")
        for metric, column in METRIC_COLUMNS.items()
        for prefix, agg_func in (
            ("avg", avg),
            ("max", F.max),
            ("sum", F.sum),
            ("med", integer_median),
        )
        if (prefix, metric) != ("med", "entro")
    ]
    active_user_answers = filter_on_tag(activity).join(
        aggregate_active_answerers(activity, settings), TAG_USER_KEY, "left_semi"
    )
    median_entropy = compute_lower_median(
        active_user_answers, TAG_USER_KEY, "cont_entropy", ENTROPY_BUCKET_WIDTH
    )
    return (
        aggregate_active_answerers(activity, settings, *aggregates)
        .join(
            median_entropy.withColumnRenamed("cont_entropy", "med_a_entro"),
            TAG_USER_KEY,
        )
        .select(*TAG_USER_KEY, *ANSWER_FEATURES)
    )


def compute_related_tag_features(activity: DataFrame) -> DataFrame:
    """Aggregate the count, scores and spans of on-tag and related answers, weighted by relatedness to the tag."""
    weight = col("weight")
    return activity.groupBy(TAG_USER_KEY).agg(
        F.sum(weight).alias("cnt_t"),
        *[
            agg_func(weight * col(metric)).alias(f"{prefix}_t_{metric}")
            for metric in ("score", "span")
            for prefix, agg_func in (("sum", F.sum), ("max", F.max))
        ],
    )


def compute_early_post_features(
    posts: DataFrame, users: DataFrame, settings: Settings, kind: str
) -> DataFrame:
    """Compute each user's post count, mean span and maximum span in the observation period, across all tags.

    The columns are ``cnt_<kind>``, ``sum_<kind>_span`` (a mean, despite its name) and ``max_<kind>_span``.
    """
    return (
        filter_within_days_of_signup(posts, users, settings.period_days)
        .groupBy("owner_user_id")
        .agg(
            count("*").alias(f"cnt_{kind}"),
            avg("span").alias(f"sum_{kind}_span"),
            F.max("span").alias(f"max_{kind}_span"),
        )
    )


def expand_to_labelled_tags(user_features: DataFrame, labels: DataFrame) -> DataFrame:
    """Repeat a user's row for every tag in which the user is labelled."""
    return (
        labels.select(TAG_USER_KEY)
        .join(user_features, "owner_user_id")
        .select("tag", *user_features.columns)
    )


def with_label(tag_user_features: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep labelled users, rename ``owner_user_id`` to ``id``, and add the label as ``expert_score``."""
    scores = labels.select(*TAG_USER_KEY, col("score600").alias("expert_score"))
    return scores.join(tag_user_features, TAG_USER_KEY).withColumnRenamed(
        "owner_user_id", "id"
    )


def activity_features(
    labels: DataFrame,
    answer_stats: DataFrame,
    related_stats: DataFrame,
    question_stats: DataFrame,
    comment_stats: DataFrame,
) -> DataFrame:
    """Join the label and the 32 activity features. Question and comment features are null without such posts."""
    combined = (
        answer_stats.join(related_stats, TAG_USER_KEY)
        .join(question_stats, "owner_user_id", "left")
        .join(comment_stats, "owner_user_id", "left")
    )
    columns = [name for name in EXPERT_DATASET.columns if name not in STANDING_FEATURES]
    return with_label(combined, labels).select(columns)


def with_expert_flag(labelled: DataFrame, settings: Settings) -> DataFrame:
    """Add ``is_expert``, derived from ``expert_score``."""
    return labelled.withColumn("is_expert", is_expert("expert_score", settings))


def expert_labels(
    activity: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``(tag, id, expert_score, is_expert)`` for the users in the training table."""
    return with_expert_flag(
        with_label(aggregate_active_answerers(activity, settings), labels), settings
    ).drop("cnt_a")


def expert_dataset(
    activity: DataFrame, pageranks: DataFrame, skills: DataFrame
) -> DataFrame:
    """Build the training table from :func:`activity_features` and PageRank and skill snapshots; fill nulls with 0."""
    user_id = col("user_id").alias("id")
    return (
        activity.join(
            pageranks.select("tag", user_id, col("pagerank").alias("val_u_pgr")),
            ["tag", "id"],
            "left",
        )
        .join(
            skills.select("tag", user_id, col("ts").alias("val_u_trs")),
            ["tag", "id"],
            "left",
        )
        .to(StructType.fromDDL(EXPERT_DATASET.ddl))
        .fillna(0)
    )

"""Top tag selection, tag co-occurrence counts and tag similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    map_from_arrays,
    row_number,
    size,
    try_divide,
    when,
)

from greenhorn.functions.arrays import with_pushdown_barrier
from greenhorn.functions.numeric import rounded_ratio
from greenhorn.functions.tags import split_tags, tag_array, intersect_tags
from greenhorn.operators.posts import exclude_community_owned
from greenhorn.settings import Settings


def top_tags(catalogue: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``top_k`` most used tags as ``(tag, catalogue_count, place)``, breaking ties by name.

    The unpartitioned ranking window runs after the limit, so it processes at most ``top_k`` rows.
    """
    sort_order = [desc("count"), asc("tag_name")]
    return (
        catalogue.orderBy(*sort_order)
        .limit(settings.top_k)
        .select(
            col("tag_name").alias("tag"),
            col("count").alias("catalogue_count"),
            row_number().over(Window.orderBy(*sort_order)).cast("long").alias("place"),
        )
    )


def top_tag_questions(questions: DataFrame, tag_names: Sequence[str]) -> DataFrame:
    """Return individually owned questions with any of ``tag_names``, setting ``tags`` to the array of matching tags."""
    tagged = exclude_community_owned(questions).withColumn(
        "tags", with_pushdown_barrier(intersect_tags("tags", tag_names))
    )
    return tagged.filter(size("tags") > 0)


def count_tag_co_occurrences(questions: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Count the ``questions`` for each ``source`` tag, with a ``per_target`` map of co-occurrence counts.

    Aggregating by source with one counter per target avoids generating tag pairs for each question,
    and each task shuffles one row per tag regardless of skew. Also supports streaming DataFrames.
    """
    exploded = questions.select(
        with_pushdown_barrier(split_tags("tags")).alias("tags")
    ).withColumn("source", explode("tags"))
    target_counts = array(
        *[count_if(array_contains("tags", target)) for target in targets]
    )
    return exploded.groupBy("source").agg(
        count("*").alias("questions"),
        map_from_arrays(tag_array(targets), target_counts.cast("array<bigint>")).alias(
            "per_target"
        ),
    )


def co_occurrences(
    tag_counts: DataFrame, catalogue: DataFrame, settings: Settings
) -> DataFrame:
    """Explode :func:`count_tag_co_occurrences` output into one row per frequent ``source`` tag and ``target``.

    ``together`` counts questions with both tags and may be zero. ``catalogue_count`` refers to the source tag.
    """
    frequent_tags = catalogue.filter(col("count") > settings.min_tag_count).select(
        col("tag_name").alias("source"), col("count").alias("catalogue_count")
    )
    return tag_counts.join(frequent_tags, "source").select(
        "source",
        explode("per_target").alias("target", "together"),
        "questions",
        "catalogue_count",
    )


def compute_tag_pair_counts(pair_counts: DataFrame) -> DataFrame:
    """Return the nonzero :func:`co_occurrences` pairs, with each count's ratio to the source's catalogue count."""
    ratio = try_divide("together", "catalogue_count").alias("catalogue_ratio")
    return pair_counts.filter(col("together") > 0).select(
        "source", "target", "together", ratio
    )


def similarity_weight(settings: Settings) -> Column:
    """Return the rounded fraction of the source's questions with the target tag; null unless above ``min_similarity``.

    The denominator comes from the input questions. Catalogue counts cover the whole site, so dividing by them
    would make a tag's self-similarity differ from 1.
    """
    is_similar = col("together") / col("questions") > settings.min_similarity
    return when(is_similar, rounded_ratio("together", "questions"))


def tag_similarity(pair_counts: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(source, target, weight)`` for the :func:`co_occurrences` pairs above the similarity threshold."""
    weighted_pairs = pair_counts.select(
        "source", "target", similarity_weight(settings).alias("weight")
    )
    return weighted_pairs.filter(col("weight").isNotNull())


def related_questions(
    questions: DataFrame, similarity: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``(id, tag, weight)`` with the maximum similarity for each active question and related top tag."""
    active_questions = exclude_community_owned(questions).filter(
        (col("answer_count") != 0) | (col("comment_count") != 0)
    )
    related_tags = similarity.filter(col("weight") > settings.related_similarity)
    return (
        active_questions.select("id", explode(split_tags("tags")).alias("source"))
        .join(related_tags, "source")
        .groupBy("id", col("target").alias("tag"))
        .agg(F.max("weight").alias("weight"))
    )

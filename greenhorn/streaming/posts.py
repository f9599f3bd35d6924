"""Streaming jobs for answers, questions and comments. Rows may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when
from pyspark.sql.streaming import DataStreamWriter

from greenhorn.functions.numeric import sum_where
from greenhorn.operators import quality, scores, tags
from greenhorn.operators.features import QUESTION_COMMENT_FEATURES
from greenhorn.operators.partitioning import repartition_evenly
from greenhorn.operators.posts import comments_as_posts, filter_within_days_of_signup
from greenhorn.plans.tables import Tables
from greenhorn.sources import schemas
from greenhorn.sources.schemas import Table
from greenhorn.sources.scratch import Scratch
from greenhorn.sources.versions import KeyedTable
from greenhorn.streaming.job import MicroBatchJob, StatefulJob, StreamJob

EARLY_ACTIVITY = Table(
    "early_activity",
    "user_id bigint, cnt_q bigint, total_q_span bigint, max_q_span bigint, "
    "cnt_c bigint, total_c_span bigint, max_c_span bigint",
    ("user_id",),
)


class ContentQualityStream(StreamJob):
    """Appends text quality metrics for early answers. Stateless, with exactly-once output from the file sink."""

    inputs = (schemas.ANSWERS,)

    def __init__(self, tables: Tables, job_dir: str):
        super().__init__(tables, job_dir)
        self._users = tables.corpus.users
        self._output = self.folder / schemas.CONTENT_QUALITY.name
        self._output.make_folder()

    def _writer(self, answers: DataFrame) -> DataStreamWriter:
        early_answers = scores.select_observed_answers(
            answers, self._users, self.settings, self.settings.period_days
        )
        metrics = quality.content_quality(repartition_evenly(early_answers))
        return metrics.writeStream.format("parquet").option("path", self._output.path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.CONTENT_QUALITY.ddl).parquet(
            self._output.path
        )


class EarlyActivityStream(MicroBatchJob):
    """Incrementally updates each user's early question and comment features, well before a label is available.

    The table stores exact span totals rather than means, because totals are additive across batches.
    """

    inputs = (
        schemas.QUESTIONS.only("owner_user_id", "creation_date"),
        schemas.COMMENTS,
    )

    def __init__(self, tables: Tables, job_dir: str):
        super().__init__(tables, job_dir)
        self._users = tables.corpus.users
        self._activity = KeyedTable(self.spark, job_dir, EARLY_ACTIVITY)

    def apply(self, batch_id: int, questions: DataFrame, comments: DataFrame) -> None:
        question_posts = questions.withColumn("kind", lit("q"))
        posts = question_posts.unionByName(
            comments_as_posts(comments).withColumn("kind", lit("c"))
        )
        aggregates = []
        for kind in ("q", "c"):
            is_kind = col("kind") == kind
            aggregates += [
                count_if(is_kind).alias(f"cnt_{kind}"),
                sum_where(is_kind, "span").alias(f"total_{kind}_span"),
                F.max(when(is_kind, col("span")).otherwise(0)).alias(
                    f"max_{kind}_span"
                ),
            ]
        early_posts = filter_within_days_of_signup(
            posts, self._users, self.settings.period_days
        )
        increments = early_posts.groupBy(col("owner_user_id").alias("user_id")).agg(
            *aggregates
        )
        self._activity.merge(increments, batch_id, max_q_span=F.max, max_c_span=F.max)

    def result(self) -> DataFrame:
        means = {
            f"sum_{kind}_span": try_divide(f"total_{kind}_span", f"cnt_{kind}")
            for kind in ("q", "c")
        }
        return (
            self._activity.read()
            .withColumns(means)
            .select("user_id", *QUESTION_COMMENT_FEATURES)
            .fillna(0)
        )


class TagSimilarityStream(StatefulJob):
    """Incrementally updates the tag similarity table.

    The state store keeps counters for every tag, since any pair may exceed the threshold later. Weights are
    recomputed for the tags that a batch updates, and their pairs are upserted or deleted.
    """

    inputs = (schemas.QUESTIONS.only("tags"),)

    def __init__(self, tables: Tables, job_dir: str):
        super().__init__(tables, job_dir)
        self._catalogue = tables.corpus.catalogue
        self._targets = tables.target_tags
        self._pairs = KeyedTable(self.spark, job_dir, schemas.TAG_SIMILARITY)

    def _writer(self, questions: DataFrame) -> DataStreamWriter:
        counters = tags.count_tag_co_occurrences(questions, self._targets)
        return counters.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, counters: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            # Spark commits state as the batch is consumed, so read it in full even on a replay.
            counts = tags.co_occurrences(
                scratch.keep(counters, "counters"), self._catalogue, self.settings
            )
            weighted_pairs = counts.withColumn(
                "weight", tags.similarity_weight(self.settings)
            )
            self._pairs.upsert(
                weighted_pairs, batch_id, remove_if=col("weight").isNull()
            )

    def result(self) -> DataFrame:
        return self._pairs.read()

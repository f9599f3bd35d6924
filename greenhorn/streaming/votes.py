"""Streaming jobs over votes. Whether a vote counts depends on its event time, never on its arrival time.

Each batch is aggregated before any join, and reads of large tables are pruned to the id ranges in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from greenhorn.functions.dates import elapsed_days
from greenhorn.operators import contests, scores
from greenhorn.operators.posts import aggregate_daily_votes, filter_voted
from greenhorn.plans.tables import Tables
from greenhorn.sources import schemas
from greenhorn.sources.ranges import IdRanges
from greenhorn.sources.schemas import Table
from greenhorn.sources.scratch import Scratch
from greenhorn.sources.store import DATE_PARTITION_COLUMN, TableStore
from greenhorn.sources.versions import AppendTable, KeyedTable
from greenhorn.streaming.job import MicroBatchJob

RUNNING_SCORES = Table(
    "expert_scores",
    "owner_user_id bigint, tag string, score600 bigint",
    ("owner_user_id", "tag"),
)
CONTEST_SCORES = Table(
    "contest_scores", "id bigint, parent_id bigint, score bigint", ("id",)
)
ANSWER_LINKS = schemas.ANSWERS.only("id", "parent_id")
KNOWN_ANSWERS = Table(
    "known_answers",
    "post_id bigint, parent_id bigint, asked timestamp_ntz",
    ("post_id",),
)
PENDING_VOTES = Table(
    "waiting_votes",
    "post_id bigint, voted timestamp_ntz, net bigint",
    ("post_id", "voted"),
)
QUESTION_VOTES = Table("question_votes", PENDING_VOTES.ddl, PENDING_VOTES.key)
CHANGED_DATES = Table("changed_dates", schemas.QUESTION_CONTESTS.ddl)


class ExpertScoresStream(MicroBatchJob):
    """Maintains each user's running score per top tag, with an expert flag that downvotes can revoke."""

    inputs = (schemas.VOTES,)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._answers = tables.kept("tagged_answers", sorted_by="id")
        self._scores = KeyedTable(self.spark, folder, RUNNING_SCORES)

    def apply(self, batch_id: int, votes: DataFrame) -> None:
        answers = self._answers.filter(IdRanges(votes, "post_id").cover("id"))
        eligible = filter_voted(
            scores.join_cohort_tallies(
                answers, aggregate_daily_votes(votes), self.settings
            )
        )
        self._scores.merge(
            eligible.groupBy(*RUNNING_SCORES.key).agg(F.sum("net").alias("score600")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._scores.read().withColumn(
            "is_expert", scores.is_expert("score600", self.settings)
        )


class ContestScoresStream(MicroBatchJob):
    """Maintains each answer's contest score from a stream of votes and a stream of answers.

    Each answer is stored with its question's timestamp. Votes for an unknown post are buffered as daily totals and
    evicted once their answer arrives. Votes on questions go straight to a separate table, which is read only if an
    answer ever arrives with the same id as a question. A stream-stream join would have to keep every vote in state
    indefinitely, because either side may arrive late.
    """

    inputs = (schemas.VOTES, ANSWER_LINKS)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._questions = tables.corpus.questions.select("id", "creation_date")
        self._answers = AppendTable(self.spark, folder, KNOWN_ANSWERS)
        self._on_questions = AppendTable(self.spark, folder, QUESTION_VOTES)
        self._waiting = KeyedTable(self.spark, folder, PENDING_VOTES)
        self._scores = KeyedTable(self.spark, folder, CONTEST_SCORES)

    def apply(self, batch_id: int, votes: DataFrame, answers: DataFrame) -> None:
        parents = self._questions.toDF("parent_id", "asked").filter(
            IdRanges(answers, "parent_id").cover("parent_id")
        )
        self._answers.append(
            answers.withColumnRenamed("id", "post_id").join(
                parents, "parent_id", "left"
            ),
            batch_id,
        )
        is_answer = col("parent_id").isNotNull()
        is_question = col("question_time").isNotNull()
        with Scratch(self.spark) as scratch:
            pending = self._pending(batch_id, votes, scratch)
            eligible = pending.filter(
                elapsed_days("asked", "voted").between(0, self.settings.period_days)
            )
            increments = eligible.groupBy(col("post_id").alias("id"), "parent_id").agg(
                F.sum("net").alias("score")
            )
            self._scores.merge(increments, batch_id, parent_id=F.min)
            self._on_questions.append(
                pending.filter(is_question & ~is_answer), batch_id
            )
            # Update the buffered votes last, because a retried batch must see them unchanged.
            updates = pending.filter(
                when(is_answer, col("waited")).otherwise(~is_question)
            )
            self._waiting.upsert(updates, batch_id, remove_if=is_answer)

    def result(self) -> DataFrame:
        return self._scores.read()

    def waiting_votes(self) -> DataFrame:
        """Return the buffered daily vote totals that do not match any question or answer yet."""
        return self._waiting.read()

    def _pending(self, batch_id: int, votes: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the new and buffered vote totals for the batch's posts, joined to answer and question metadata."""
        new_answer_ids = self._answers.read([batch_id]).select("post_id")
        new_totals = scratch.keep(
            contests.daily_vote_counts(votes).select(PENDING_VOTES.columns), "tallies"
        )
        affected_ids = new_totals.select("post_id").union(new_answer_ids)
        id_filter = IdRanges(affected_ids, "post_id").cover("post_id")
        questions = self._questions.toDF("post_id", "question_time").filter(id_filter)

        buffered = (
            self._waiting.read()
            .filter(id_filter)
            .join(affected_ids, "post_id", "left_semi")
        )
        if not (
            colliding_ids := new_answer_ids.join(questions, "post_id", "left_semi")
        ).isEmpty():
            buffered = buffered.union(
                self._on_questions.read()
                .filter(id_filter)
                .join(colliding_ids, "post_id")
            )
        totals = new_totals.withColumn("waited", lit(False)).union(
            buffered.withColumn("waited", lit(True))
        )
        totals = totals.groupBy(*PENDING_VOTES.key).agg(
            F.sum("net").alias("net"), F.max("waited").alias("waited")
        )
        joined = totals.join(self._answers.read().filter(id_filter), "post_id", "left")
        return scratch.keep(joined.join(questions, "post_id", "left"), "pending")


class QuestionContestsStream(MicroBatchJob):
    """Maintains the contest table, partitioned by question date. The initial ranking uses zero scores.

    Each batch reranks only the contests it has votes for and copies the other rows of their partitions unchanged.
    The new partition contents are staged before the overwrite, so an interrupted overwrite can be retried.
    """

    inputs = (schemas.VOTES,)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._entries = tables.kept("contest_entries", sorted_by="answer_id")
        self._scores = KeyedTable(self.spark, folder, CONTEST_SCORES)
        self._changed = AppendTable(self.spark, folder, CHANGED_DATES)
        self._store = TableStore(self.spark, folder)
        seed_marker = self.folder / "_seeded"
        if not seed_marker.exists():
            initial = contests.question_contests(
                self._entries.withColumn("score", lit(0)), tables.decided_questions
            )
            self._store.replace(schemas.QUESTION_CONTESTS, initial)
            seed_marker.write_text("")

    def apply(self, batch_id: int, votes: DataFrame) -> None:
        if batch_id not in self._changed.versions():
            entries = self._entries.filter(
                IdRanges(votes, "post_id").cover("answer_id")
            )
            eligible = contests.join_contest_votes(
                entries, contests.daily_vote_counts(votes), self.settings
            )
            self._scores.merge(
                contests.sum_net_votes(eligible), batch_id, parent_id=F.min
            )
            with Scratch(self.spark) as scratch:
                self._changed.append(
                    self._changed_dates(self._scores.changes(batch_id), scratch),
                    batch_id,
                )
        self._store.replace_dates(
            schemas.QUESTION_CONTESTS, self._changed.read([batch_id])
        )
        self._changed.discard_all_but(1)

    def result(self) -> DataFrame:
        return self._store.read(schemas.QUESTION_CONTESTS)

    def _changed_dates(self, changed_scores: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the full, updated contents of each date partition that has a contest with a changed score."""
        affected_ids = changed_scores.select(
            col("parent_id").alias("question_id")
        ).distinct()
        candidates = self._entries.filter(
            IdRanges(changed_scores, "parent_id").cover("question_id")
        )
        entries = scratch.keep(
            candidates.join(affected_ids, "question_id", "left_semi"), "touched_entries"
        )
        dates = [
            day
            for (day,) in entries.select(col("creation_date").cast("date"))
            .distinct()
            .collect()
        ]
        if not dates:
            return self._changed.read([])
        existing = self._store.read_dates(
            schemas.QUESTION_CONTESTS, min(dates), max(dates)
        )
        existing = scratch.keep(
            existing.filter(col(DATE_PARTITION_COLUMN).isin(dates)).drop(
                DATE_PARTITION_COLUMN
            ),
            "stored_dates",
        )

        current_scores = self._scores.read().filter(
            IdRanges(entries, "answer_id").cover("id")
        )
        scored = entries.join(
            current_scores.select(col("id").alias("answer_id"), "score"),
            "answer_id",
            "left",
        )
        reranked = contests.question_contests(
            scored.fillna(0, "score"), existing.drop("rank_id", "rank")
        )
        return reranked.unionByName(
            existing.join(affected_ids.toDF("id"), "id", "left_anti")
        )

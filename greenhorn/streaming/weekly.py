"""Streaming jobs that publish weekly windows. A week closes when data for a later week arrives or the input ends."""

from __future__ import annotations

import logging
from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, size

from greenhorn.functions.dates import is_complete_week, week_index, week_start
from greenhorn.operators import defeats
from greenhorn.operators.contests import (
    filter_complete_weeks,
    per_tag,
    explode_entries,
    with_week,
)
from greenhorn.operators.graph import contest_edges
from greenhorn.operators.pagerank.ranks import get_frozen_ranks, collect_judge_weeks
from greenhorn.operators.pagerank.solver import RANKS
from greenhorn.operators.scores import with_judge_week
from greenhorn.plans.tables import Tables
from greenhorn.plans.upkeep import LinkStore, RatingStore
from greenhorn.settings import Settings
from greenhorn.sources import schemas
from greenhorn.sources.schemas import Table
from greenhorn.sources.versions import AppendTable, KeyedTable
from greenhorn.streaming.job import MicroBatchJob

log = logging.getLogger(__name__)

WEEKLY_EDGES = Table(
    "weekly_edges",
    "tag string, week bigint, week_start date, src bigint, tar bigint, weight bigint",
)


class WeeklyJob(MicroBatchJob):
    """Buffers the open week's rows across batches and publishes each week once, when it closes.

    A week may therefore span any number of batches. Rows that arrive after their week has closed are written to a
    late-rows table and reported. Published results never change.
    """

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        ddl = ", ".join(
            f"{name} {dtype}"
            for name, dtype in {**self.inputs[0].types, "week": "bigint"}.items()
        )
        self._open = AppendTable(self.spark, folder, Table("open_rows", ddl))
        self._late = AppendTable(
            self.spark, folder, Table("late_rows", f"{ddl}, weeks_late bigint")
        )

    def apply(self, batch_id: int, df: DataFrame) -> None:
        week = col("week")
        num_closed = self.weeks_closed()
        batch = df if "week" in df.columns else with_week(df, self.settings)
        is_late = is_complete_week("week", self.settings) & (
            week < greatest(lit(num_closed), self._clock())
        )
        watermark, num_late = batch.agg(F.max(self._clock()), count_if(is_late)).first()
        # A retried batch sees its own weeks as closed, so only the first attempt can identify late rows.
        if batch_id not in self._late.versions():
            self._late.append(
                batch.filter(is_late).withColumn(
                    "weeks_late", self._weeks_late(num_closed)
                ),
                batch_id,
            )
            if num_late:
                log.warning(
                    "%d rows of batch %d are for closed weeks and were set aside",
                    num_late,
                    batch_id,
                )

        buffered = self._open.read(self._open.versions(before=batch_id)[-1:])
        pending = buffered.unionByName(batch.filter(~is_late))
        self._close_before(watermark or 0, pending)
        self._open.append(
            pending.filter(week.between(self.weeks_closed(), self.settings.last_week)),
            batch_id,
        )
        self._open.discard_all_but(2)

    def finish(self, df: DataFrame) -> None:
        self._close_before(len(self.settings.weeks), self.open_rows())

    def open_rows(self) -> DataFrame:
        """Return the buffered rows whose week is still open."""
        return self._open.read(self._open.versions()[-1:]).filter(
            col("week") >= self.weeks_closed()
        )

    def late_rows(self) -> DataFrame:
        """Return the late rows with their ``week`` and ``weeks_late``."""
        return self._late.read()

    @abstractmethod
    def weeks_closed(self) -> int:
        """Return the number of published weeks, counting from week 0."""

    @abstractmethod
    def _publish(self, df: DataFrame, weeks: range) -> None:
        """Publish the next ``weeks``, given all their rows in ``df``. They count as closed only on completion."""

    def _clock(self) -> Column:
        """Return a row's watermark: the number of weeks, from week 0, known to have ended when it arrives."""
        return col("week")

    def _weeks_late(self, num_closed: int) -> Column:
        """Return a row's lateness: the number of closed weeks from its own week onward."""
        return num_closed - col("week")

    def _close_before(self, stop_week: int, pending: DataFrame) -> None:
        if weeks := self.settings.weeks[self.weeks_closed() : max(stop_week, 0)]:
            self._publish(
                pending.filter(col("week").between(weeks[0], weeks[-1])), weeks
            )


class WeeklyEdgesStream(WeeklyJob):
    """Appends each week's edge counts once, deduplicating redelivered contests."""

    inputs = (schemas.QUESTION_CONTESTS,)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._edges = AppendTable(self.spark, folder, WEEKLY_EDGES)

    def weeks_closed(self) -> int:
        return max(self._edges.versions(), default=0)

    def result(self) -> DataFrame:
        return self._edges.read()

    def _publish(self, contests: DataFrame, weeks: range) -> None:
        self._edges.append(
            _build_weekly_edges(contests.distinct(), self.settings), weeks.stop
        )


class PageRankStream(WeeklyJob):
    """Merges weekly edges into each tag's graph and freezes each user's PageRank when their judge week closes.

    PageRank is computed only for graphs in which a user is judged, and for the latest graph, which warm-starts the
    next solve.
    """

    inputs = (schemas.CONTEST_EDGES,)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._cohort = with_judge_week(
            tables.keep("expert_scores").judge_cohort, self.settings
        )
        self._graph = LinkStore(self.spark, folder, self.settings)
        self._ranks = AppendTable(self.spark, folder, RANKS)
        self._standings = KeyedTable(self.spark, folder, schemas.PAGERANK_FEATURE)
        self._standings.upsert(self._cohort.withColumn("pagerank", lit(0.0)), 0)

    def weeks_closed(self) -> int:
        return self._graph.weeks_merged()

    def result(self) -> DataFrame:
        return self._standings.read()

    def _publish(self, edges: DataFrame, weeks: range) -> None:
        due_users = self._cohort.filter(col("week").between(weeks[0], weeks[-1]))
        judge_weeks = collect_judge_weeks(due_users, self.settings)
        previous_ranks = self._ranks.read(self._ranks.versions(before=weeks.stop)[-1:])
        with self._graph.merging(edges, weeks) as graphs:
            weeks_by_tag = {
                tag: {weeks[-1], *judge_weeks.get(tag, ())} for tag in graphs.tags
            }
            ranks = graphs.solve(weeks_by_tag, start=previous_ranks, wanted=due_users)
            self._standings.upsert(
                get_frozen_ranks(due_users, ranks, self.settings), weeks.stop
            )
            self._ranks.append(ranks.filter(col("week") == weeks[-1]), weeks.stop)
        self._ranks.discard_all_but(2)


class RatingsStream(WeeklyJob):
    """Rates each week's deduplicated contests in chronological order and appends the resulting ratings.

    Ratings are persisted in a table keyed by tag and user. A stateful operator would have to key its state by tag,
    which would put all of a tag's users into a single state value.
    """

    inputs = (schemas.QUESTION_CONTESTS,)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._ratings = RatingStore(self.spark, folder, self.settings)
        self._ratings.create(tables.starting_ratings)

    def weeks_closed(self) -> int:
        return self._ratings.weeks_rated()

    def result(self) -> DataFrame:
        return self._ratings.history()

    def _publish(self, contests: DataFrame, weeks: range) -> None:
        self._ratings.advance(contests.distinct(), weeks[-1])


class GracePeriodStandingsStream(RatingsStream):
    """Publishes each week's edges and ratings once ``grace_hours`` have passed since the week ended.

    Contests are delivered in ``arrival_date`` order, and that column drives the watermark. A contest that arrives at
    or after its week's deadline goes to the late-rows table, regardless of batch boundaries. Its ``weeks_late`` is
    its arrival week minus its own week.
    """

    inputs = (schemas.ARRIVING_CONTESTS,)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._edges = AppendTable(self.spark, folder, WEEKLY_EDGES)

    def edges(self) -> DataFrame:
        """Return the published edges."""
        return self._edges.read()

    def lateness(self, delivered: DataFrame) -> DataFrame:
        """Summarize ``delivered`` contests, late contests and published output per tag and complete week."""
        keys = ["tag", "week"]
        late_stats = (
            per_tag(self.late_rows())
            .groupBy(keys)
            .agg(
                count("*").alias("late_contests"),
                F.sum(size("rank_id")).alias("late_entries"),
                F.max("weeks_late").alias("max_weeks_late"),
            )
        )
        rating_aggs = count("*").alias("published_ratings"), avg("mu").alias("mean_mu")
        rating_stats = self.result().groupBy(keys).agg(*rating_aggs)
        edge_stats = self.edges().groupBy(keys).agg(count("*").alias("published_edges"))
        contests = per_tag(filter_complete_weeks(delivered, self.settings))
        report = contests.groupBy(keys).agg(count("*").alias("contests"))
        for stats in (late_stats, rating_stats, edge_stats):
            report = report.join(stats, keys, "left")
        fill_columns = [name for name in report.columns if name != "mean_mu"]
        return report.fillna(0, fill_columns).select(*fill_columns, "mean_mu")

    def _clock(self) -> Column:
        return week_index(
            col("arrival_date") - timedelta(hours=self.settings.grace_hours),
            self.settings,
        )

    def _weeks_late(self, num_closed: int) -> Column:
        return week_index("arrival_date", self.settings) - col("week")

    def _publish(self, contests: DataFrame, weeks: range) -> None:
        contests = contests.drop("arrival_date")
        self._edges.append(
            _build_weekly_edges(contests.distinct(), self.settings), weeks.stop
        )
        super()._publish(contests, weeks)


def _build_weekly_edges(contests: DataFrame, settings: Settings) -> DataFrame:
    entries = with_week(explode_entries(contests), settings)
    edges = contest_edges(
        defeats.build_pairwise_defeats(entries, col("rank"), "creation_date", "week")
    )
    return edges.withColumn("week_start", week_start("week", settings))

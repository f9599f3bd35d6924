"""Incremental updates to stored results, avoiding a full recompute from the first week."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from greenhorn.operators.contests import with_week
from greenhorn.operators.graph import aggregate_edges
from greenhorn.operators.pagerank.links import (
    LINKS,
    OUT_WEIGHTS,
    edges_to_links,
    out_weights,
)
from greenhorn.operators.pagerank.ranks import WeeklyGraphs
from greenhorn.operators.skill.ratings import conservative_skill, get_latest_ratings
from greenhorn.operators.skill.replay import replay_contests
from greenhorn.plans.run import PipelineRun
from greenhorn.plans.tables import Tables
from greenhorn.settings import Settings
from greenhorn.sources.folders import Location
from greenhorn.sources.schemas import EXPERT_DATASET, JUDGE_COHORT, Table, TableError
from greenhorn.sources.scratch import Scratch
from greenhorn.sources.store import TableStore
from greenhorn.sources.versions import AppendTable, KeyedTable, bind_to_settings

GRAPH = Table(
    "graph",
    "tag string, src bigint, tar bigint, weight bigint, first_week bigint, last_week bigint",
    ("tag", "src", "tar"),
)
RATINGS = Table(
    "ratings",
    "tag string, user_id bigint, mu double, sigma double, last_week bigint",
    ("tag", "user_id"),
)
RATING_HISTORY = Table(
    "rating_history",
    "tag string, user_id bigint, week bigint, mu double, sigma double, ts double",
)


class GraphStore:
    """Versioned edge table holding each tag's cumulative graph.

    The version number is the number of weeks merged, so the edges and the high-water mark are committed
    atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._edges = KeyedTable(spark, folder, GRAPH)

    def weeks_merged(self) -> int:
        """Return the number of weeks merged, counting from week 0."""
        return self._edges.latest_version() or 0

    def merge(self, edges: DataFrame, weeks: range) -> None:
        """Merge the weekly ``edges`` for a range of complete weeks, skipping weeks that are already merged."""
        next_week = self.weeks_merged()
        if weeks.start > next_week:
            raise ValueError(
                f"week {next_week} must be merged before week {weeks.start}"
            )
        if weeks.stop > next_week:
            new_edges = aggregate_edges(
                edges.filter(col("week").between(next_week, weeks.stop - 1))
            )
            self._edges.merge(new_edges, weeks.stop, first_week=F.min, last_week=F.max)

    def read(self) -> DataFrame:
        """Return the current graph, one row per edge."""
        return self._edges.read()


class LinkStore:
    """Append-only store of each tag's PageRank links and outgoing weights, with one directory per batch of weeks.

    Each batch of edges is converted once, without reading or rewriting existing data.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        self.spark, self.settings = spark, settings
        self._links = AppendTable(spark, folder, LINKS)
        self._weights = AppendTable(spark, folder, OUT_WEIGHTS)

    def weeks_merged(self) -> int:
        """Return the number of weeks merged, counting from week 0."""
        return max(self._links.versions(), default=0)

    @contextmanager
    def merging(self, edges: DataFrame, weeks: range) -> Iterator[WeeklyGraphs]:
        """Yield graphs that include the ``edges`` of the next ``weeks``, and commit only if the block succeeds."""
        if weeks.start != self.weeks_merged():
            raise ValueError(
                f"the next week to merge is {self.weeks_merged()}, not {weeks.start}"
            )
        versions = self._links.versions()
        with Scratch(self.spark) as scratch:
            links = scratch.keep(
                edges_to_links(edges.filter(col("week").between(weeks[0], weeks[-1]))),
                "new_links",
            )
            weights = scratch.keep(out_weights(links), "new_weights")
            all_links = self._links.read(versions).union(links)
            all_weights = self._weights.read(versions).union(weights)
            yield WeeklyGraphs(all_links, self.settings, scratch, all_weights)
            self._weights.append(weights, weeks.stop)
            self._links.append(links, weeks.stop)


class RatingStore:
    """Store of current ratings and their weekly history, versioned by the number of weeks rated."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        bind_to_settings(Location(spark, folder), settings)
        self.spark = spark
        self.settings = settings
        self._ratings = KeyedTable(spark, folder, RATINGS)
        self._history = AppendTable(spark, folder, RATING_HISTORY)

    def create(self, roster: DataFrame) -> None:
        """Initialize the store with the ``mu`` and ``sigma`` of ``roster``. No-op if it already exists."""
        self._ratings.upsert(roster.withColumn("last_week", lit(None).cast("long")), 0)

    def weeks_rated(self) -> int:
        """Return the number of weeks rated, counting from week 0."""
        if self._ratings.latest_version() is None:
            raise TableError(
                "the rating store does not exist yet: create it from the roster first"
            )
        return max(self._history.versions(), default=0)

    def advance(self, contests: DataFrame, through_week: int) -> None:
        """Rate the weeks after the last committed one, through ``through_week``. Other contests are ignored."""
        first_week = self.weeks_rated()
        last_week = min(through_week, self.settings.last_week)
        self._apply_history()
        if first_week <= last_week:
            pending_contests = with_week(contests, self.settings).filter(
                col("week").between(first_week, last_week)
            )
            with Scratch(self.spark) as scratch:
                new_history = replay_contests(
                    pending_contests, self._ratings.read(), self.settings, scratch
                )
                self._history.append(
                    new_history.withColumn("ts", conservative_skill()), last_week + 1
                )
            self._apply_history()

    def read(self) -> DataFrame:
        """Return the current ratings, one row per tag and user in the roster."""
        return self._ratings.read()

    def history(self) -> DataFrame:
        """Return every rating at the end of each week in which it was updated, with its conservative skill ``ts``."""
        return self._history.read()

    def _apply_history(self) -> None:
        """Upsert unapplied history into the ratings. History is written first, so it can be ahead after a crash."""
        version = self.weeks_rated()
        if version > self._ratings.latest_version():
            self._ratings.upsert(
                get_latest_ratings(self._history.read([version])), version
            )


def load_judge_cohort(
    tables: Tables, store: TableStore, tag: str | None = None
) -> None:
    """Write the judge cohort for the run date, overwriting the whole table or, if given, only ``tag``."""
    cohort = tables.judge_cohort.withColumn("run_date", lit(tables.settings.run_date))
    if tag is None:
        store.replace(JUDGE_COHORT, cohort)
    else:
        store.replace_tag(JUDGE_COHORT, cohort, tag)


def refresh_dataset(run: PipelineRun, scratch: Scratch) -> DataFrame:
    """Rebuild a previous run's outputs for a new run date, and compare the new export with the previous one."""
    old_standing_cols = [
        col(f"val_u_{name}").alias(f"old_{name}") for name in ("pgr", "trs")
    ]
    previous = scratch.keep(
        run.output.read(EXPERT_DATASET).select("tag", "id", *old_standing_cols),
        "earlier_export",
    )
    run.resume()
    is_new = col("old_pgr").isNull().alias("is_new")
    joined = run.read(EXPERT_DATASET).join(previous, ["tag", "id"], "left")
    return joined.select(
        "tag",
        "id",
        "expert_score",
        is_new,
        "old_pgr",
        "val_u_pgr",
        "old_trs",
        "val_u_trs",
    )

"""Contest graph and PageRank queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenhorn.operators import graph, hindsight
from greenhorn.operators.pagerank.links import build_point_in_time_links
from greenhorn.operators.pagerank.ranks import WeeklyGraphs
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.reports import standings
from greenhorn.settings import Settings


def contest_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly weighted edges from each answerer to everyone who outranked them."""
    return Tables.open(spark, data_dir, settings).contest_edges


def cumulative_graph(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each edge's cumulative weight history, so the graph can be queried as of any week."""
    return graph.build_cumulative_graph(
        contest_edges(spark, data_dir, settings), settings
    )


def graph_nodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the users in each tag's graph, with their first appearance and their win and loss counts."""
    return graph.graph_nodes(Tables.open(spark, data_dir, settings).weekly_defeats)


def graph_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the size of each tag's cumulative graph by week."""
    return graph.graph_growth(contest_edges(spark, data_dir, settings), settings)


def pagerank_latest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute every answerer's weighted PageRank on each tag's full graph."""
    return Tables.open(spark, data_dir, settings).latest_ranks.select(
        "tag", "user_id", "pagerank", "scaled"
    )


def pagerank_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute every answerer's PageRank at the end of each week."""
    ranks = Tables.open(spark, data_dir, settings).graphs.ranks(settings.weeks)
    return ranks.select("tag", "week", "user_id", "pagerank", "scaled")


def pagerank_warm_start(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    new_weeks: int = 4,
) -> DataFrame:
    """Update PageRank with the last ``new_weeks`` weeks, using the previous ranks as warm start and fallback."""
    graphs = Tables.open(spark, data_dir, settings).graphs
    previous_ranks = graphs.ranks([settings.last_week - new_weeks])
    updated_ranks = graphs.ranks(
        [settings.last_week], start=previous_ranks, carried=True
    )
    return updated_ranks.select(
        "tag", "user_id", "is_new", "start_value", "pagerank", "rounds", "converged"
    )


def pagerank_weekly_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate PageRank snapshots using weekly warm starts and a loose tolerance instead of full convergence."""
    tables = Tables.open(spark, data_dir, settings).keep(
        "expert_scores", "scored_entries"
    )
    return tables.graphs.standings(tables.judge_cohort, carried=True)


def point_in_time_standings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute labelled users' wins, losses and PageRank using only answers and votes known by their snapshot week."""
    tables = Tables.open(spark, data_dir, settings).keep("vote_tallies")
    cohort = tables.keep("expert_scores").judge_cohort
    rankings = hindsight.build_point_in_time_rankings(
        tables.contest_entries, tables.contest_ballots, settings, tables.scratch
    )
    links = tables.scratch.keep(
        build_point_in_time_links(rankings, settings), "past_links"
    )
    ranks = WeeklyGraphs(links, settings, tables.scratch).standings(cohort)
    joined = ranks.join(
        hindsight.count_wins_and_losses(rankings, cohort, settings), ["tag", "user_id"]
    )
    return joined.select("tag", "user_id", "judge_date", "wins", "losses", "pagerank")


def pagerank_convergence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each weekly graph's iteration count and convergence status, for tuning the solver."""
    return standings.summarize_convergence(
        Tables.open(spark, data_dir, settings).graphs.ranks(settings.weeks)
    )


def pagerank_replay_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the cheaper weekly replay's drift from fully converged PageRank, to help choose between them."""
    tables = Tables.open(spark, data_dir, settings).keep(
        "expert_scores", "scored_entries"
    )
    return standings.compute_replay_drift(
        tables.pagerank_feature,
        tables.graphs.standings(tables.judge_cohort, carried=True),
    )

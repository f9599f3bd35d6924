"""Queries that model questions as ranked contests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from greenhorn.operators import contests
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.reports import contests as reports
from greenhorn.reports import sketches
from greenhorn.session import apply_default_conf
from greenhorn.settings import Settings
from greenhorn.sources.corpus import Corpus
from greenhorn.sources.schemas import QUESTION_CONTESTS
from greenhorn.sources.store import TableStore


def contest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each answer's net votes within the voting window after its question, used to rank contests."""
    corpus = Corpus(apply_default_conf(spark), data_dir)
    daily_votes = contests.daily_vote_counts(corpus.votes)
    return contests.contest_scores(
        corpus.answers, corpus.questions, daily_votes, settings
    )


def answer_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the answers to each question by net votes, then by date."""
    tables = Tables.open(spark, data_dir, settings)
    daily_votes = contests.daily_vote_counts(tables.corpus.votes)
    return contests.rank_answers(
        tables.competing_answers, tables.corpus.questions, daily_votes, settings
    )


def accepted_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's accepted answerer, or the reason no other user's answer was accepted."""
    corpus = Corpus(apply_default_conf(spark), data_dir)
    outcomes = contests.with_acceptance(corpus.questions, corpus.answers)
    return outcomes.select("id", "asker_id", "accept_id", "outcome")


def question_contests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Write each top-tag question's ranked answerers, asker and accepted answerer, organized by question date."""
    return Tables.open(spark, data_dir, settings).stored(QUESTION_CONTESTS, store_dir)


def contests_date_range(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    start_date: date = date(2009, 1, 1),
    end_date: date = date(2009, 3, 31),
) -> DataFrame:
    """Write the contests by date and read back an inclusive date range, one row per contest and tag."""
    tables = Tables.open(spark, data_dir, settings)
    store = TableStore(spark, tables.scratch.folder("store"))
    store.replace(QUESTION_CONTESTS, tables.question_contests)
    contests_in_range = contests.per_tag(
        store.read_dates(QUESTION_CONTESTS, start_date, end_date)
    )
    return contests_in_range.select(
        "id", "tag", "question_date", "rank_id", "rank", "asker_id", "accept_id"
    )


def contest_entrants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode contests into one row per tag and entry."""
    tables = Tables.open(spark, data_dir, settings)
    return contests.contest_entrants(
        tables.ranked_entries, tables.decided_questions, settings
    )


def weekly_contest_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count contests, entries and users due for a snapshot, per tag and complete week of the replay."""
    tables = Tables.open(spark, data_dir, settings)
    return reports.compute_weekly_volume(
        tables.top_tags,
        tables.contest_entries,
        tables.decided_questions,
        tables.judge_cohort,
        settings,
    )


def contest_lookahead_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure look-ahead bias: how much each week's contests depend on answers and votes from later weeks."""
    tables = Tables.open(spark, data_dir, settings)
    return reports.measure_lookahead(
        tables.contest_entries, tables.contest_ballots, settings
    )


def acceptance_by_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often the accepted answer agrees with the vote ranking."""
    tables = Tables.open(spark, data_dir, settings)
    return reports.acceptance_by_rank(tables.ranked_entries, tables.decided_questions)


def roster_growth_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate weekly and cumulative distinct answerers per tag, for sizing graphs and rating state."""
    return sketches.estimate_distinct_answerers(
        Tables.open(spark, data_dir, settings).contest_entries, settings
    )

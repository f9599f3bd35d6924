"""Definitions of all derived tables and their lineage from the raw tables."""

from __future__ import annotations

from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from greenhorn.functions.dates import start_of_day
from greenhorn.operators import (
    contests,
    defeats,
    features,
    graph,
    quality,
    scores,
    tags,
)
from greenhorn.operators.pagerank.links import build_contest_links
from greenhorn.operators.pagerank.ranks import WeeklyGraphs
from greenhorn.operators.posts import (
    comments_as_posts,
    filter_created_by_cutoff,
    aggregate_daily_votes,
)
from greenhorn.operators.skill import ratings
from greenhorn.operators.skill.replay import replay_contests
from greenhorn.session import run_concurrently, apply_default_conf
from greenhorn.settings import Settings
from greenhorn.sources.corpus import Corpus
from greenhorn.sources.schemas import ANSWER_SCORES, Table
from greenhorn.sources.scratch import Scratch
from greenhorn.sources.store import TableStore

# Upstream tables of the activity features. They do not depend on each other.
ACTIVITY_INPUTS = ("answer_totals", "tag_similarity", "content_quality")


class Tables:
    """Derived tables for a given corpus and settings.

    Each table is a DataFrame attribute built on first access. Most stay lazy, so Spark plans the whole query
    from the raw scans to the result. Materialize a table with :meth:`keep` if it is read more than once;
    downstream tables built afterwards read the materialized copy. When a table can be derived in two ways,
    the one that reuses materialized data is chosen.
    """

    def __init__(self, corpus: Corpus, settings: Settings, scratch: Scratch):
        self.spark = apply_default_conf(corpus.spark)
        self.corpus = corpus
        self.settings = settings
        self.scratch = scratch
        self._stored: set[str] = set()
        self._locks: dict[str, Lock] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, settings: Settings) -> Tables:
        """Create an instance for the corpus in ``data_dir``, with a session-scoped scratch directory."""
        return cls(Corpus(spark, data_dir), settings, Scratch(spark))

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Register ``df`` as the materialized table ``name``, so that it is not recomputed."""
        setattr(self, name, df)
        self._stored.add(name)

    def kept(self, name: str, sorted_by: str | None = None) -> DataFrame:
        """Materialize a table once, even under concurrent calls, and return the materialized copy.

        Passing ``sorted_by`` on the first call sorts within partitions, so filters on that column skip most
        of each file.
        """
        with self._locks.setdefault(name, Lock()):
            if name not in self._stored:
                df = getattr(self, name)
                df = df.sortWithinPartitions(sorted_by) if sorted_by else df
                self.use_stored(name, self.scratch.keep(df, name))
        return getattr(self, name)

    def keep(self, *names: str) -> Tables:
        """Materialize several tables concurrently using :meth:`kept`."""
        run_concurrently(self.spark, self.kept, names)
        return self

    def stored(self, table: Table, store_dir: str | None = None) -> DataFrame:
        """Create or overwrite a declared table in ``store_dir`` (default: scratch directory) and read it back."""
        store = TableStore(self.spark, store_dir or self.scratch.folder("store"))
        store.replace(table, getattr(self, table.name))
        return store.read(table)

    # Tags

    @cached_property
    def top_tags(self) -> DataFrame:
        """The most frequently used tags."""
        return tags.top_tags(self.corpus.catalogue, self.settings)

    @cached_property
    def top_tag_counts(self) -> dict[str, int]:
        """Counts of the ``top_k`` tags in rank order, collected for use as literals to avoid many joins."""
        return dict(self.top_tags.select("tag", "catalogue_count").collect())

    @property
    def target_tags(self) -> list[str]:
        """Top tags with a count above ``min_tag_count``, used as targets for tag similarity."""
        return [
            tag
            for tag, count in self.top_tag_counts.items()
            if count > self.settings.min_tag_count
        ]

    @cached_property
    def top_tag_questions(self) -> DataFrame:
        """Individually owned questions, with their top tags as an array."""
        return tags.top_tag_questions(self.corpus.questions, list(self.top_tag_counts))

    @cached_property
    def co_occurrences(self) -> DataFrame:
        """Question counts per frequent tag and top tag."""
        counts = tags.count_tag_co_occurrences(self.corpus.questions, self.target_tags)
        return tags.co_occurrences(counts, self.corpus.catalogue, self.settings)

    @cached_property
    def tag_similarity(self) -> DataFrame:
        """Similarity between frequent tags and top tags."""
        return tags.tag_similarity(self.co_occurrences, self.settings)

    @cached_property
    def related_questions(self) -> DataFrame:
        """Active questions for each top tag and its related tags.

        ``tag_similarity`` is materialized first so that Spark can use its size to choose the join strategy.
        """
        return tags.related_questions(
            self.corpus.questions, self.kept("tag_similarity"), self.settings
        )

    # Scores and labels

    @cached_property
    def vote_tallies(self) -> DataFrame:
        """Daily vote counts up to the later vote cutoff. Shared by labels and contests when materialized."""
        cutoff = max(
            self.settings.label_votes_cutoff, self.settings.contest_votes_cutoff
        )
        return aggregate_daily_votes(
            filter_created_by_cutoff(self.corpus.votes, cutoff)
        )

    @cached_property
    def cohort_answers(self) -> DataFrame:
        """Answers within the label horizon, by users who have been observed for the full horizon."""
        return scores.cohort_answers(
            self.corpus.answers, self.corpus.users, self.settings
        )

    @cached_property
    def tagged_answers(self) -> DataFrame:
        """Cohort answers joined to the top tags of their questions."""
        return scores.join_top_tags(self.cohort_answers, self.top_tag_questions)

    @cached_property
    def cohort_votes(self) -> DataFrame:
        """Cohort answers joined to their daily vote counts."""
        if "vote_tallies" in self._stored:
            return scores.join_cohort_tallies(
                self.cohort_answers, self.vote_tallies, self.settings
            )
        return scores.cohort_votes(
            self.cohort_answers, self.corpus.votes, self.settings
        )

    @cached_property
    def answer_totals(self) -> DataFrame:
        """Vote totals per cohort answer. Shared by early scores and labels when materialized."""
        return scores.answer_totals(self.cohort_votes, self.settings)

    @cached_property
    def early_answers(self) -> DataFrame:
        """Answers in the observation period, with their early votes, question ID and author ID."""
        if "answer_scores" in self._stored:
            return self.answer_scores.join(
                self.corpus.answers.select("id", "parent_id", "owner_user_id"), "id"
            )
        return scores.early_answers(self.answer_totals, self.settings)

    @cached_property
    def answer_scores(self) -> DataFrame:
        """Early answers projected to the ``ANSWER_SCORES`` schema."""
        return self.early_answers.select(ANSWER_SCORES.columns)

    @cached_property
    def expert_scores(self) -> DataFrame:
        """Expert scores, used as training labels."""
        return scores.expert_scores(self.answer_totals, self.top_tag_questions)

    @property
    def judge_cohort(self) -> DataFrame:
        """Labelled users with the snapshot date (``judge_date``) for their PageRank and skill rating."""
        return scores.judge_cohort(self.expert_scores, self.settings)

    # Activity features

    @cached_property
    def content_quality(self) -> DataFrame:
        """Text metrics of early answers."""
        bodies = quality.select_early_answer_bodies(
            self.corpus.answers, self.corpus.users, self.settings
        )
        return quality.content_quality(bodies)

    @cached_property
    def related_answers(self) -> DataFrame:
        """Early answers joined to their related top tags, including users with no label for the tag."""
        return features.related_answers(self.early_answers, self.related_questions)

    @cached_property
    def measured_answers(self) -> DataFrame:
        """:attr:`related_answers` with text metrics."""
        answers_with_metrics = features.with_text_metrics(
            self.early_answers, self.content_quality
        )
        return features.related_answers(answers_with_metrics, self.related_questions)

    @cached_property
    def answer_activity(self) -> DataFrame:
        """The activity columns of :attr:`measured_answers`, filtered to labelled users."""
        self.keep(*ACTIVITY_INPUTS)
        activity = self.measured_answers.select(features.ACTIVITY_COLUMNS)
        return features.filter_labelled_users(activity, self.expert_scores)

    @cached_property
    def answering(self) -> DataFrame:
        """Statistics of each cohort user's early on-tag answers."""
        return features.compute_answer_features(
            self.kept("measured_answers"), self.settings
        )

    @cached_property
    def asking(self) -> DataFrame:
        """Features of each cohort user's early questions."""
        users = filter_created_by_cutoff(self.corpus.users, self.settings.signup_cutoff)
        return features.compute_early_post_features(
            self.corpus.questions, users, self.settings, "q"
        )

    @cached_property
    def commenting(self) -> DataFrame:
        """Features of each cohort user's early comments."""
        users = filter_created_by_cutoff(self.corpus.users, self.settings.signup_cutoff)
        return features.compute_early_post_features(
            comments_as_posts(self.corpus.comments), users, self.settings, "c"
        )

    @cached_property
    def activity_features(self) -> DataFrame:
        """The label and all features except PageRank and skill rating."""
        if "answer_scores" not in self._stored:
            self.keep(*ACTIVITY_INPUTS)
        related_features = features.compute_related_tag_features(
            self.kept("measured_answers")
        )
        return features.activity_features(
            self.expert_scores,
            self.answering,
            related_features,
            self.asking,
            self.commenting,
        )

    @cached_property
    def expert_labels(self) -> DataFrame:
        """Binary expert labels for the users in the training table."""
        self.keep("answer_totals", "tag_similarity")
        return features.expert_labels(
            self.related_answers, self.expert_scores, self.settings
        )

    # Contests

    @cached_property
    def contest_questions(self) -> DataFrame:
        """Questions eligible to be contests."""
        return contests.contest_questions(self.top_tag_questions, self.settings)

    @cached_property
    def decided_questions(self) -> DataFrame:
        """Contest questions with their asker and accepted answerer."""
        return contests.with_acceptance(self.contest_questions, self.corpus.answers)

    @cached_property
    def competing_answers(self) -> DataFrame:
        """Answers eligible for ranking."""
        return contests.competing_answers(
            self.corpus.answers, self.corpus.users, self.settings
        )

    @cached_property
    def contest_ballots(self) -> DataFrame:
        """Daily vote counts up to the contest vote cutoff. The cutoff filter is pushed down to the scan."""
        cutoff = self.settings.contest_votes_cutoff
        if "vote_tallies" in self._stored:
            return self.vote_tallies.filter(
                (col("ballots") > 0) & (col("voted") <= start_of_day(cutoff))
            )
        return contests.daily_vote_counts(
            filter_created_by_cutoff(self.corpus.votes, cutoff)
        )

    @cached_property
    def contest_entries(self) -> DataFrame:
        """One row per contest entry, before ranking."""
        return contests.contest_entries(self.competing_answers, self.contest_questions)

    @cached_property
    def scored_entries(self) -> DataFrame:
        """One row per contest entry, with its net votes."""
        return contests.with_score(
            self.contest_entries, self.contest_ballots, self.settings
        )

    @cached_property
    def ranked_entries(self) -> DataFrame:
        """One row per contest entry, with its rank."""
        if "question_contests" in self._stored:
            return contests.explode_entries(self.question_contests)
        return contests.with_rank(self.kept("scored_entries"))

    @cached_property
    def question_contests(self) -> DataFrame:
        """One row per contest."""
        return contests.question_contests(self.scored_entries, self.decided_questions)

    # Standings: PageRank and skill ratings

    @cached_property
    def weekly_defeats(self) -> DataFrame:
        """Pairwise contest outcomes for complete weeks. Comparing scores and dates is equivalent to comparing ranks."""
        if "question_contests" in self._stored:
            entries = self.ranked_entries
            sort_key = col("rank")
        else:
            entries = self.kept("scored_entries")
            sort_key = struct(*contests.standing())
        return defeats.build_pairwise_defeats(
            contests.filter_complete_weeks(entries, self.settings), sort_key, "week"
        )

    @cached_property
    def contest_edges(self) -> DataFrame:
        """Weekly edges from each answerer to those who outranked them."""
        return graph.contest_edges(self.weekly_defeats)

    @cached_property
    def links(self) -> DataFrame:
        """Contest graphs as PageRank links, a format that stays compact even for contests with many entries."""
        return build_contest_links(self.kept("ranked_entries"), self.settings)

    @cached_property
    def graphs(self) -> WeeklyGraphs:
        """Weekly graphs prepared for the PageRank solver."""
        return WeeklyGraphs(self.kept("links"), self.settings, self.scratch)

    @cached_property
    def latest_ranks(self) -> DataFrame:
        """PageRank on each tag's full graph."""
        return self.graphs.ranks([self.settings.last_week])

    @cached_property
    def pagerank_feature(self) -> DataFrame:
        """Each labelled user's PageRank snapshot."""
        return self.graphs.standings(self.keep("expert_scores").judge_cohort)

    @cached_property
    def starting_ratings(self) -> DataFrame:
        """Initial ratings for every answerer in each tag."""
        entries = (
            self.ranked_entries
            if "question_contests" in self._stored
            else self.contest_entries
        )
        return ratings.starting_ratings(entries, self.settings.skill)

    @cached_property
    def rating_roster(self) -> DataFrame:
        """Initial ratings, with the snapshot date for labelled users."""
        return ratings.rating_roster(self.starting_ratings, self.judge_cohort)

    @cached_property
    def acceptance_matches(self) -> DataFrame:
        """Matches in which the accepted answerer beats the asker."""
        entries = self.kept("contest_entries")
        roster = self.kept("starting_ratings")
        return ratings.acceptance_matches(
            entries, self.decided_questions, roster, self.settings
        )

    @cached_property
    def rating_history(self) -> DataFrame:
        """Every answerer's rating after each week in which they competed."""
        return replay_contests(
            self.kept("question_contests"),
            self.starting_ratings,
            self.settings,
            self.scratch,
        )

    @cached_property
    def final_ratings(self) -> DataFrame:
        """Every answerer's rating after the last complete week."""
        history = self.rating_history
        return ratings.get_latest_ratings(
            history.unionByName(self.starting_ratings.withColumn("week", lit(-1)))
        )

    @cached_property
    def skill_feature(self) -> DataFrame:
        """Every answerer's final rating, plus the skill snapshot for labelled users."""
        history = self.rating_history
        return ratings.skill_feature(self.rating_roster, history, self.settings)

    @cached_property
    def expert_dataset(self) -> DataFrame:
        """The training table, reusing any materialized tables and bypassing the restartable pipeline steps."""
        self.keep(*ACTIVITY_INPUTS, "question_contests")
        self.keep("expert_scores").keep(
            "activity_features", "pagerank_feature", "skill_feature"
        )
        return features.expert_dataset(
            self.activity_features, self.pagerank_feature, self.skill_feature
        )

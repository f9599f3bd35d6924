"""Model questions as contests in which answerers are ranked by the votes on their answers.

A participating answer is an *entry*. Contest data has two layouts:

* One row per entry, with ``question_id``, the question's ``creation_date`` and ``tags``, and ``user_id``.
  Most jobs use this layout because it handles skew: even a question with a third of all answers spans many tasks.
* One row per contest, with its entries in arrays. This is the stored layout, and each row is one rated match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from greenhorn.functions.dates import is_complete_week, week_index
from greenhorn.operators.posts import (
    DOWN,
    UP,
    filter_created_by_cutoff,
    aggregate_daily_votes,
    filter_voted,
    with_signup,
    with_votes,
)
from greenhorn.settings import Settings

# Sentinel asker id for questions with no owner.
NO_ASKER = 0
# Tied answers are numbered within buckets of 2^16 ids. Ids are unique, so this also bounds the bucket size.
ID_RANGE_BITS = 16


def daily_vote_counts(votes: DataFrame) -> DataFrame:
    """Aggregate upvotes and downvotes by day. Other vote types do not affect contests."""
    return aggregate_daily_votes(votes.filter(col("vote_type_id").between(UP, DOWN)))


def contest_questions(tagged_questions: DataFrame, settings: Settings) -> DataFrame:
    """Return the top-tag questions created by the activity cutoff that have a positive ``answer_count``."""
    return filter_created_by_cutoff(tagged_questions, settings.activity_cutoff).filter(
        col("answer_count") > 0
    )


def _answer_keys() -> list[Column]:
    return [col("id").alias("answer_id"), col("parent_id").alias("question_id")]


def competing_answers(
    answers: DataFrame, users: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``(answer_id, question_id, user_id, posted)`` for known users' answers from signup to activity cutoff."""
    answers_with_signup = with_signup(
        filter_created_by_cutoff(answers, settings.activity_cutoff), users
    )
    return answers_with_signup.filter(col("creation_date") >= col("signup")).select(
        *_answer_keys(),
        col("owner_user_id").alias("user_id"),
        col("creation_date").cast("date").alias("posted"),
    )


def join_question_columns(
    answers: DataFrame, questions: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add ``columns`` from ``questions``, joining on ``question_id``."""
    return answers.join(
        questions.select(col("id").alias("question_id"), *columns), "question_id", how
    )


def contest_entries(eligible_answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Return one unranked row per entry. This does not require reading any votes."""
    return join_question_columns(eligible_answers, questions, "creation_date", "tags")


def join_contest_votes(
    entries: DataFrame, daily_votes: DataFrame, settings: Settings
) -> DataFrame:
    """Join entries to their :func:`daily_vote_counts` for the period starting at the question's creation date."""
    return with_votes(
        entries,
        daily_votes,
        post="answer_id",
        anchor="creation_date",
        days=settings.period_days,
    )


def sum_net_votes(entry_votes: DataFrame) -> DataFrame:
    """Return ``(id, parent_id, score)`` for each answer with votes in the output of :func:`join_contest_votes`."""
    group_cols = [col("answer_id").alias("id"), col("question_id").alias("parent_id")]
    return (
        filter_voted(entry_votes).groupBy(group_cols).agg(F.sum("net").alias("score"))
    )


def contest_scores(
    answers: DataFrame, questions: DataFrame, daily_votes: DataFrame, settings: Settings
) -> DataFrame:
    """Compute :func:`sum_net_votes` for raw answers, without filtering by author, date or tag."""
    with_question_date = join_question_columns(
        answers.select(_answer_keys()), questions, "creation_date"
    )
    return sum_net_votes(join_contest_votes(with_question_date, daily_votes, settings))


def with_score(
    entries: DataFrame, daily_votes: DataFrame, settings: Settings
) -> DataFrame:
    """Add each entry's net votes as ``score``, defaulting to 0."""
    score = coalesce(F.sum("net"), lit(0)).alias("score")
    return (
        join_contest_votes(entries, daily_votes, settings)
        .groupBy(entries.columns)
        .agg(score)
    )


def standing() -> list[Column]:
    """Return the sort keys for scored entries: highest score, then earliest date. Entries equal on both are tied."""
    return [-col("score"), col("posted")]


def _dense_rank_column() -> Column:
    return (
        dense_rank()
        .over(Window.partitionBy("question_id").orderBy(*standing()))
        .cast("long")
    )


def with_rank(scored: DataFrame) -> DataFrame:
    """Add dense ``rank``, ``entry_index`` (ordered by rank and id), and the contest's ``entries`` and ``last_rank``.

    To avoid sorting all of a question's answers in one task, answers are bucketed by score, date and id range.
    The bucket counts are sorted, and their ranks and offsets are joined back. ``scored`` is read twice.
    """
    bucket_keys = ["question_id", "score", "posted", "id_range"]
    bucketed = scored.withColumn("id_range", shiftright("answer_id", ID_RANGE_BITS))
    contest_window = Window.partitionBy("question_id")
    cumulative_window = contest_window.orderBy(*standing(), "id_range")
    bucket_ranks = (
        bucketed.groupBy(bucket_keys).count().withColumn("rank", _dense_rank_column())
    )
    bucket_ranks = bucket_ranks.select(
        *bucket_keys,
        "rank",
        (F.sum("count").over(cumulative_window) - col("count")).alias("ahead"),
        F.sum("count").over(contest_window).alias("entries"),
        F.max("rank").over(contest_window).alias("last_rank"),
    )
    entry_index = (
        col("ahead")
        + row_number().over(Window.partitionBy(bucket_keys).orderBy("answer_id"))
        - 1
    )
    return bucketed.join(bucket_ranks, bucket_keys).select(
        *scored.columns,
        "rank",
        entry_index.alias("entry_index"),
        "entries",
        "last_rank",
    )


def rank_answers(
    eligible_answers: DataFrame,
    questions: DataFrame,
    daily_votes: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return ``(id, parent_id, owner_user_id, score, rank)`` per competing answer, even if its question is missing."""
    with_question_date = join_question_columns(
        eligible_answers, questions, "creation_date", how="left"
    )
    ranked = with_rank(with_score(with_question_date, daily_votes, settings))
    column_mapping = {
        "answer_id": "id",
        "question_id": "parent_id",
        "user_id": "owner_user_id",
    }
    return ranked.select(*column_mapping, "score", "rank").withColumnsRenamed(
        column_mapping
    )


def with_acceptance(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``asker_id``, the acceptance ``outcome``, and the accepted answer's author as ``accept_id``.

    ``accept_id`` is set only for the outcome ``other``: the answer exists and its author is not the asker.
    """
    authors = answers.select(
        col("id").alias("answer_id"), col("owner_user_id").alias("author_id")
    )
    asker = coalesce("owner_user_id", lit(NO_ASKER))
    author = col("author_id")
    has_accepted_answer = col("accepted_answer_id").isNotNull()
    # Use the question id as the join key when there is no accepted answer, to avoid skew on null keys.
    join_condition = (
        coalesce("accepted_answer_id", "id") == col("answer_id")
    ) & has_accepted_answer
    outcome = (
        when(~has_accepted_answer, "none")
        .when(col("answer_id").isNull(), "missing")
        .when(author.isNull(), "no_author")
        .when(author == asker, "self")
        .otherwise("other")
    )
    return questions.join(authors, join_condition, "left").select(
        *questions.columns,
        asker.alias("asker_id"),
        when(author != asker, author).alias("accept_id"),
        outcome.alias("outcome"),
    )


def question_contests(scored: DataFrame, decided_questions: DataFrame) -> DataFrame:
    """Build one row per contest from scored entries and the output of :func:`with_acceptance`.

    ``rank_id`` lists the authors ordered by rank and answer id, and ``rank`` lists their ranks. Collecting a
    contest's entries already requires a single task, so the ranking window reuses that shuffle.
    """
    entry = struct("rank", "answer_id", "user_id")
    entries_by_contest = (
        scored.withColumn("rank", _dense_rank_column())
        .groupBy(col("question_id").alias("id"))
        .agg(sort_array(collect_list(entry)).alias("field"))
    )
    return entries_by_contest.join(decided_questions, "id").select(
        "id",
        "creation_date",
        "tags",
        col("field.user_id").alias("rank_id"),
        "field.rank",
        "asker_id",
        "accept_id",
    )


def explode_entries(contests: DataFrame) -> DataFrame:
    """Explode contests into one row per entry, including the columns that :func:`with_rank` adds."""
    with_totals = contests.withColumns(
        {"entries": size("rank").cast("long"), "last_rank": array_max("rank")}
    )
    return with_totals.select(
        "*", posexplode(arrays_zip("rank_id", "rank")).alias("entry_index", "entry")
    ).select(
        col("id").alias("question_id"),
        "creation_date",
        "tags",
        col("entry.rank_id").alias("user_id"),
        "entry.rank",
        col("entry_index").cast("long"),
        "entries",
        "last_rank",
    )


def with_week(contests: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``week`` in which the question was asked. Accepts contests or entries."""
    return contests.withColumn("week", week_index("creation_date", settings))


def filter_complete_weeks(contests: DataFrame, settings: Settings) -> DataFrame:
    """Add ``week`` and keep the contests or entries in complete weeks, which the weekly replays cover."""
    return with_week(contests, settings).filter(is_complete_week("week", settings))


def per_tag(contests: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per ``tag`` for each contest or entry."""
    return contests.withColumn("tag", explode("tags")).drop("tags")


def contest_entrants(
    ranked: DataFrame, decided_questions: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per contest, tag and ranked entry, with its week and whether its author was accepted."""
    entries = with_week(
        join_question_columns(ranked, decided_questions, "accept_id"), settings
    )
    is_accepted = col("user_id").eqNullSafe(col("accept_id")).alias("is_accepted")
    return per_tag(entries).select(
        col("question_id").alias("id"),
        "tag",
        "entry_index",
        "user_id",
        "rank",
        "entries",
        is_accepted,
        "week",
    )

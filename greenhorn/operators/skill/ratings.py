"""The roster of rated users, and the features and metrics derived from their rating history."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    last,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
    when,
)

from greenhorn.functions.dates import week_index
from greenhorn.functions.numeric import mills_ratio, normal_pdf, normal_cdf
from greenhorn.operators.contests import filter_complete_weeks, per_tag
from greenhorn.operators.skill.gaussians import from_moments, to_moments
from greenhorn.operators.skill.match import rate_matches
from greenhorn.operators.skill.replay import PLAYER_KEY, warn_unconverged
from greenhorn.settings import Settings, SkillSettings
from greenhorn.sources.scratch import Scratch

CONSERVATIVE_SIGMAS = 3


def conservative_skill() -> Column:
    """Return a conservative lower bound on skill from ``mu`` and ``sigma``. It is 0 for a new player."""
    return col("mu") - CONSERVATIVE_SIGMAS * col("sigma")


def starting_ratings(entries: DataFrame, model: SkillSettings) -> DataFrame:
    """Return the initial ``(tag, user_id, mu, sigma)`` for every user with an entry in a tag."""
    answerers = per_tag(entries).select(PLAYER_KEY).distinct()
    return answerers.withColumns(
        {"mu": lit(float(model.mu)), "sigma": lit(float(model.sigma))}
    )


def rating_roster(initial_ratings: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the initial ratings with the ``judge_date`` of labelled users and a skill snapshot ``ts`` of 0."""
    with_judge_date = initial_ratings.join(cohort, PLAYER_KEY, "left")
    return with_judge_date.select(
        *PLAYER_KEY, "judge_date", lit(0.0).alias("ts"), "mu", "sigma"
    )


def get_latest_ratings(history: DataFrame) -> DataFrame:
    """Return each player's latest ``mu`` and ``sigma``, with the week of that rating as ``last_week``."""
    latest = [max_by(name, "week").alias(name) for name in ("mu", "sigma")]
    return history.groupBy(PLAYER_KEY).agg(*latest, F.max("week").alias("last_week"))


def skill_feature(
    roster: DataFrame,
    history: DataFrame,
    settings: Settings,
    weeks: range | None = None,
) -> DataFrame:
    """Update the roster's ratings from ``history`` and snapshot ``ts`` at the end of the week of ``judge_date``.

    ``history`` covers ``weeks``, by default all complete weeks, and ``roster`` is the state before them. Users whose
    judge week is outside that range, or who had not played by then, keep the roster's ``ts``, with no fallback to an
    earlier week.
    """
    weeks = settings.weeks if weeks is None else weeks
    model = settings.skill
    rating = struct("week", conservative_skill().alias("ts"), "mu", "sigma")
    # Each collected array has at most one element per week.
    player_histories = history.groupBy(PLAYER_KEY).agg(
        collect_list(rating).alias("career")
    )
    judge_week_skill = array_max(
        F.filter("career", lambda x: x["week"] <= col("judge_week"))
    )["ts"]
    prior_skill = when(
        (col("mu") != model.mu) | (col("sigma") != model.sigma), conservative_skill()
    )
    snapshot = when(
        col("judge_week").between(weeks.start, weeks.stop - 1),
        coalesce(judge_week_skill, prior_skill),
    )
    latest = [
        coalesce(array_max("career")[name], name).alias(name)
        for name in ("mu", "sigma")
    ]
    return (
        roster.withColumn("judge_week", week_index("judge_date", settings))
        .join(player_histories, PLAYER_KEY, "left")
        .select(
            *PLAYER_KEY, "judge_date", coalesce(snapshot, "ts").alias("ts"), *latest
        )
    )


def get_week_start_ratings(
    history: DataFrame, model: SkillSettings, also: DataFrame | None = None
) -> DataFrame:
    """Return each user's ``mu`` and ``sigma`` as of the start of every week in which they played.

    ``also`` lists additional ``(tag, user_id, week)`` keys. With a row for every requested week, a rating lookup
    is a plain equi-join, and having the week in the join key reduces skew from very active users.
    """
    if also is not None:
        by_player_week = history.unionByName(also, allowMissingColumns=True).groupBy(
            *PLAYER_KEY, "week"
        )
        history = by_player_week.agg(
            F.max("mu").alias("mu"), F.max("sigma").alias("sigma")
        )
    preceding_weeks = (
        Window.partitionBy(PLAYER_KEY)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_columns = [
        coalesce(
            last(name, ignorenulls=True).over(preceding_weeks), lit(default)
        ).alias(name)
        for name, default in (("mu", model.mu), ("sigma", model.sigma))
    ]
    return history.select(*PLAYER_KEY, "week", *prior_columns)


def _with_prior(
    df: DataFrame, priors: DataFrame, user_column: str, role: str
) -> DataFrame:
    """Join the :func:`get_week_start_ratings` for ``user_column`` as ``<role>_mu`` and ``<role>_sigma``."""
    return df.join(
        priors.toDF("tag", user_column, "week", f"{role}_mu", f"{role}_sigma"),
        ["tag", user_column, "week"],
    )


def acceptance_matches(
    entries: DataFrame,
    decided_questions: DataFrame,
    roster: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the matches in which an accepted answerer with an entry beats the asker, flagging askers on the ``roster``.

    The roster should be a materialized table: only then can Spark split the skewed partition of a very active asker.
    """
    entry_keys = entries.select(
        col("question_id").alias("id"), col("user_id").alias("accept_id")
    ).distinct()
    matches = per_tag(
        filter_complete_weeks(decided_questions, settings).join(
            entry_keys, ["id", "accept_id"]
        )
    )
    rated_askers = roster.select(
        "tag", col("user_id").alias("asker_id"), lit(True).alias("asker_rated")
    )
    flagged = matches.join(rated_askers, ["tag", "asker_id"], "left").fillna(
        False, "asker_rated"
    )
    return flagged.select(
        "id",
        "tag",
        "week",
        col("accept_id").alias("winner_id"),
        "asker_id",
        "asker_rated",
    )


def rate_duels(
    matches: DataFrame, history: DataFrame, model: SkillSettings
) -> DataFrame:
    """Return both players' ratings after each acceptance match, rated independently from week-start priors.

    The two-player update has a closed form, implemented here as column expressions.
    """
    askers = matches.select("tag", col("asker_id").alias("user_id"), "week")
    priors = get_week_start_ratings(history, model, also=askers)
    with_priors = _with_prior(
        _with_prior(matches, priors, "winner_id", "winner"), priors, "asker_id", "asker"
    )
    with_priors = with_priors.withColumns(
        {
            name: when(col("asker_rated"), col(name)).otherwise(default)
            for name, default in (
                ("asker_mu", model.unrated_mu),
                ("asker_sigma", model.unrated_sigma),
            )
        }
    )
    variances = {
        role: col(f"{role}_sigma") ** 2 + model.tau**2 for role in ("winner", "asker")
    }
    diff_std = col("spread")
    z_score = col("excess")
    mean_shift = col("shift")
    inverse_mills = normal_pdf(z_score) / normal_cdf(z_score)
    with_update_terms = (
        with_priors.withColumn(
            "spread", sqrt(sum(variances.values()) + 2 * model.beta**2)
        )
        .withColumn(
            "excess",
            (col("winner_mu") - col("asker_mu") - model.draw_margin) / diff_std,
        )
        .withColumn(
            "shift",
            when(z_score < 0, 1 / mills_ratio(-z_score)).otherwise(inverse_mills),
        )
    )
    posterior_columns = []
    for role, sign in (("winner", 1), ("asker", -1)):
        variance = variances[role]
        posterior_variance = variance * (
            1 - variance / diff_std**2 * mean_shift * (mean_shift + z_score)
        )
        posterior_columns.append(
            (col(f"{role}_mu") + sign * variance / diff_std * mean_shift).alias(
                f"{role}_mu"
            )
        )
        posterior_columns.append(sqrt(posterior_variance).alias(f"{role}_sigma"))
    return with_update_terms.select(
        "id", "tag", "winner_id", "asker_id", *posterior_columns
    )


def rate_contests(
    ranked_entries: DataFrame, history: DataFrame, settings: Settings, scratch: Scratch
) -> DataFrame:
    """Return each entry's rating after its contest, rated independently from week-start priors.

    Logs a warning for matches that do not converge.
    """
    model = settings.skill

    def rate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_sizes = batch["field"].value_lengths().to_numpy()
            entry_index, user_id, rank, mu, sigma = map(
                np.asarray, batch["field"].flatten().flatten()
            )
            result = rate_matches(from_moments(mu, sigma**2), rank, match_sizes, model)
            mu, variance = to_moments(result.beliefs)
            contest_keys = (
                batch.select(["id", "tag"])
                .take(np.repeat(np.arange(len(match_sizes)), match_sizes))
                .columns
            )
            columns = [
                *contest_keys,
                entry_index,
                user_id,
                mu,
                np.sqrt(variance),
                result.settled,
            ]
            yield pa.record_batch(
                columns,
                ["id", "tag", "entry_index", "user_id", "mu", "sigma", "settled"],
            )

    eligible_entries = filter_complete_weeks(ranked_entries, settings).filter(
        col("entries") > 1
    )
    with_priors = _with_prior(
        per_tag(eligible_entries),
        get_week_start_ratings(history, model),
        "user_id",
        "prior",
    )
    sorted_entries = sort_array(
        collect_list(
            struct("entry_index", "user_id", "rank", "prior_mu", "prior_sigma")
        )
    )
    contests = with_priors.groupBy(col("question_id").alias("id"), "tag").agg(
        sorted_entries.alias("field")
    )
    schema = "id bigint, tag string, entry_index bigint, user_id bigint, mu double, sigma double, settled boolean"
    ratings = scratch.keep(contests.mapInArrow(rate_batches, schema), "rated_contests")
    warn_unconverged(ratings.filter(~col("settled")), model)
    return ratings.drop("settled")


def compute_forecast_accuracy(
    edges: DataFrame, history: DataFrame, model: SkillSettings
) -> DataFrame:
    """Return the mean predicted outcome probability and Brier score per tag and week, using week-start ratings."""
    priors = get_week_start_ratings(history, model)
    non_self_edges = edges.filter(col("src") != col("tar"))
    with_priors = _with_prior(
        _with_prior(non_self_edges, priors, "src", "src"), priors, "tar", "tar"
    )
    diff_std = sqrt(2 * model.beta**2 + col("src_sigma") ** 2 + col("tar_sigma") ** 2)
    weight = col("weight")
    forecast = col("forecast")
    return (
        with_priors.withColumn("lead", (col("tar_mu") - col("src_mu")) / diff_std)
        .withColumn("forecast", normal_cdf(col("lead")))
        .groupBy("tag", "week")
        .agg(
            F.sum(weight).alias("pairs"),
            (F.sum(weight * forecast) / F.sum(weight)).alias("mean_probability"),
            (F.sum(weight * (1 - forecast) ** 2) / F.sum(weight)).alias("brier"),
        )
    )

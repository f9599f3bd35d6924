"""Replay each tag's matches in chronological order, parallelized across tasks within each tag.

Each match depends on the ratings produced by earlier matches, so a tag's history is inherently sequential.
To parallelize it, the history is split into time slices. A task receives one slice and its players' initial ratings
for that slice (``SEATS_SCHEMA``). All slices are replayed in parallel, starting from estimated initial ratings. Each
player's per-slice evidence is then propagated across slices to refine the estimates, as in parallel-in-time
integration (Lions, Maday and Turinici, 2001). Each iteration is one Spark job that shuffles only ratings, not matches.

After iteration k, the initial ratings of the first k + 1 slices are exact. Long histories converge much sooner, since
the error roughly halves per iteration regardless of the slice count. A final replay from the converged initial ratings
produces the weekly ratings. Slice boundaries depend only on the data, so results are identical on any cluster.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    max_by,
    when,
)

from greenhorn.functions.tags import lookup_by_tag
from greenhorn.operators.partitioning import dealt_to_tasks, get_target_parallelism
from greenhorn.operators.skill.gaussians import (
    GaussianChains,
    from_moments,
    to_moments,
    get_chain_positions,
    add_variance,
)
from greenhorn.operators.skill.match import CONVERGENCE_TOLERANCE, rate_sequentially
from greenhorn.operators.skill.schedule import MATCH_ORDER, assign_slices, build_matches
from greenhorn.session import bind_to_session, create_fixed_plan_session
from greenhorn.settings import Settings, SkillSettings
from greenhorn.sources.scratch import Scratch

log = logging.getLogger(__name__)

PLAYER_KEY = ["tag", "user_id"]
SLICE_KEY = ["task", "tag", "slice"]

# A player's initial rating for a slice. ``moved`` estimates its remaining error.
SEATS_SCHEMA = (
    "tag string, user_id bigint, slice bigint, mu double, sigma double, moved double"
)
_RATING_SCHEMA = "tag string, slice bigint, user_id bigint, mu double, sigma double"
# An end-of-slice rating, with the initial rating, the number of games played and the convergence tolerance used.
EXIT_RATINGS_SCHEMA = f"{_RATING_SCHEMA}, seat_mu double, seat_sigma double, games bigint, precision double"
# An end-of-week rating or, if ``week`` is null, the rating after a contest that did not converge.
WEEKLY_RATINGS_SCHEMA = f"{_RATING_SCHEMA}, week bigint, id bigint"
# Match convergence tolerance, as a fraction of the largest estimated error in the slice's initial ratings.
PRECISION_PER_MOVE = 0.01
# Slices vary in cost and converge in different iterations, so those with this many matches get a dedicated task.
MATCHES_PER_TASK = 10_000


def replay_contests(
    contests: DataFrame, start: DataFrame, settings: Settings, scratch: Scratch
) -> DataFrame:
    """Build matches from materialized ``contests`` and replay them with :func:`replay_matches`."""
    return replay_matches(
        build_matches(contests, settings), start, settings.skill, scratch
    )


def replay_matches(
    matches: DataFrame, start: DataFrame, model: SkillSettings, scratch: Scratch
) -> DataFrame:
    """Return ``(tag, user_id, week, mu, sigma)`` as of the end of each week in which a user's rating was updated.

    Logs a warning for matches that do not converge.

    Args:
        matches: One row per tag and match. Scanned twice, so it should be materialized.
        start: ``(tag, user_id, mu, sigma)`` for every answerer before the first match. Askers
            missing from it use the model's fixed rating for unrated users.
    """
    with Scratch(scratch.spark) as work_dir:
        sliced_matches = work_dir.keep(
            assign_slices(matches, model, work_dir), "sliced_matches"
        )
        players = sliced_matches.select(
            "tag", "slice", explode("players").alias("user_id")
        ).distinct()
        initial_ratings = players.join(
            start.select(*PLAYER_KEY, "mu", "sigma"), PLAYER_KEY
        )
        initial_ratings = work_dir.keep(
            initial_ratings.withColumn("moved", col("sigma")), "seats"
        )
        with _PartitionedSlices(sliced_matches, model) as slices:
            ratings = scratch.keep(
                slices.weekly_ratings(slices.settle(initial_ratings, work_dir)),
                "played",
            )
    warn_unconverged(ratings.filter(col("week").isNull()), model)
    latest_rating_aggs = [max_by(name, "slice").alias(name) for name in ("mu", "sigma")]
    return (
        ratings.dropna(subset="week")
        .groupBy(*PLAYER_KEY, "week")
        .agg(*latest_rating_aggs)
    )


def warn_unconverged(matches: DataFrame, model: SkillSettings) -> None:
    """Log a warning summarizing the ``(tag, id)`` rows of unconverged contests, if there are any."""
    if (
        tag_stats := matches.groupBy("tag")
        .agg(count_distinct("id"), F.min("id"))
        .collect()
    ):
        summary = ", ".join(
            f"{count} in {tag} from contest {first_id} on"
            for tag, count, first_id in sorted(tag_stats)
        )
        log.warning(
            "matches did not settle within %d sweeps: %s", model.max_sweeps, summary
        )


class _PartitionedSlices:
    """Materialized matches partitioned by slice. Use as a context manager to cache the partitions."""

    def __init__(self, matches: DataFrame, model: SkillSettings):
        tag_stats = sorted(
            matches.groupBy("tag").agg(F.max("slice") + 1, F.count("*")).collect()
        )
        self._model = model
        self._slices = {tag: num_slices for tag, num_slices, _ in tag_stats}
        num_tasks = max(
            sum(count for *_, count in tag_stats) // MATCHES_PER_TASK,
            get_target_parallelism(matches),
        )
        self._spark = create_fixed_plan_session(
            matches.sparkSession, min(sum(self._slices.values()) or 1, num_tasks)
        )
        self._matches = self._dealt(matches)

    def __enter__(self) -> _PartitionedSlices:
        self._matches.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._matches.unpersist()

    def settle(self, ratings: DataFrame, work_dir: Scratch) -> DataFrame:
        """Refine the initial ratings until they converge, skipping slices before each tag's first unconverged one."""
        converged_dfs, first_active = [], dict.fromkeys(self._slices, 0)
        while first_active := {
            tag: index
            for tag, index in first_active.items()
            if index < self._slices[tag] - 1
        }:
            offset = col("slice") - lookup_by_tag(first_active)
            observation = Observation()
            is_active = coalesce(offset >= 0, lit(False))
            converged_dfs.append(ratings.filter(~is_active))
            ratings = ratings.filter(is_active).withColumn(
                "moved", when(offset > 0, col("moved")).otherwise(0.0)
            )
            exit_ratings = self._play(
                self._matches.filter(is_active),
                ratings,
                _SliceReplay.exits,
                EXIT_RATINGS_SCHEMA,
            )
            ratings = work_dir.keep(
                _compute_next_seats(exit_ratings, self._model).observe(
                    observation, *self._first_moved(first_active)
                ),
                "seats",
            )
            metrics = observation.get
            first_active = {
                tag: metrics[f"tag_{i}"] for i, tag in enumerate(first_active)
            }
            log.info(
                "after rating pass %d, the first unsettled slices are %s",
                len(converged_dfs),
                first_active,
            )
        return reduce(DataFrame.unionByName, converged_dfs, ratings)

    def weekly_ratings(self, initial_ratings: DataFrame) -> DataFrame:
        """Replay all slices at full precision and return ``WEEKLY_RATINGS_SCHEMA`` rows."""
        return self._play(
            self._matches,
            initial_ratings.withColumn("moved", lit(0.0)),
            _SliceReplay.weekly,
            WEEKLY_RATINGS_SCHEMA,
        )

    def _first_moved(self, tags: Iterable[str]) -> Iterator[Column]:
        """Yield one aggregate per tag: its first unconverged slice, or its slice count if all have converged."""
        for i, tag in enumerate(tags):
            is_unconverged = (col("tag") == tag) & (
                col("moved") > self._model.tolerance
            )
            yield F.min(
                when(is_unconverged, col("slice")).otherwise(self._slices[tag])
            ).alias(f"tag_{i}")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return dealt_to_tasks(bind_to_session(self._spark, rows), "slice", self._slices)

    def _play(
        self,
        matches: DataFrame,
        initial_ratings: DataFrame,
        output_fn: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        model = self._model
        cogrouped = matches.groupBy(SLICE_KEY).cogroup(
            self._dealt(initial_ratings).groupBy(SLICE_KEY)
        )
        return cogrouped.applyInArrow(
            lambda slice_matches, slice_ratings: output_fn(
                _SliceReplay(slice_matches, slice_ratings, model)
            ),
            schema,
        )


class _SliceReplay:
    """Sequential replay of one slice. Less accurate initial ratings allow a looser tolerance and fewer sweeps."""

    def __init__(
        self, matches: pa.Table, initial_ratings: pa.Table, model: SkillSettings
    ):
        self._matches = matches.sort_by([(name, "ascending") for name in MATCH_ORDER])
        self._seats = initial_ratings.sort_by("user_id")
        self._users, mu, sigma, error = (
            self._seats[name].to_numpy() for name in ("user_id", "mu", "sigma", "moved")
        )
        players, ranks = (
            self._matches[name].combine_chunks() for name in ("players", "ranks")
        )
        sizes, self._entrants, ranks = map(
            np.asarray, (ranks.value_lengths(), players.flatten(), ranks.flatten())
        )
        self._match = np.repeat(np.arange(len(sizes)), sizes)

        # Unrated askers share one extra rating. It never changes, because a duel updates only the winner.
        self._skills = from_moments(
            np.append(mu, model.unrated_mu), np.append(sigma, model.unrated_sigma) ** 2
        )
        has_rating = np.isin(self._entrants, self._users)
        self._player = np.where(
            has_rating, np.searchsorted(self._users, self._entrants), len(self._users)
        )
        # If a user has several entries in a match, all start from the same rating and only the last result is kept.
        updated_entries = np.flatnonzero((self._per_entry("turn") == 1) | (ranks == 1))
        self._counted = self._last_per_player(self._match, updated_entries)
        self._precision = max(
            error.max(initial=0) * PRECISION_PER_MOVE, CONVERGENCE_TOLERANCE
        )
        update_mask = np.isin(np.arange(len(ranks)), self._counted)
        self._rated = rate_sequentially(
            self._skills,
            self._player,
            update_mask,
            ranks,
            sizes,
            model,
            self._precision,
        )

    def exits(self) -> pa.Table:
        """Return one ``EXIT_RATINGS_SCHEMA`` row per rated player."""
        initial_columns = {
            f"seat_{name}": self._seats[name] for name in ("mu", "sigma")
        }
        games = np.bincount(self._player[self._counted], minlength=len(self._users))
        tolerance = np.full(len(games), self._precision)
        return self._rows(
            self._users,
            self._skills[:-1],
            **initial_columns,
            games=games,
            precision=tolerance,
        )

    def weekly(self) -> pa.Table:
        """Return end-of-week ratings and unconverged entries as ``WEEKLY_RATINGS_SCHEMA`` rows."""
        weeks = self._per_entry("week")
        last_of_week = self._last_per_player(weeks, self._counted)
        entries = np.append(last_of_week, np.flatnonzero(~self._rated.settled))
        week = pa.array(
            weeks[entries], mask=np.arange(len(entries)) >= len(last_of_week)
        )
        contest_ids = self._per_entry("id")[entries]
        return self._rows(
            self._entrants[entries],
            self._rated.beliefs[entries],
            week=week,
            id=contest_ids,
        )

    def _per_entry(self, column: str) -> np.ndarray:
        return self._matches[column].to_numpy()[self._match]

    def _last_per_player(self, periods: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return the last entry index per player and period. ``entries`` must be in ascending order."""
        keys = periods * len(self._skills) + self._player
        reversed_entries = entries[::-1]
        return np.sort(
            reversed_entries[np.unique(keys[reversed_entries], return_index=True)[1]]
        )

    def _rows(self, users: np.ndarray, beliefs: np.ndarray, **more) -> pa.Table:
        mu, variance = to_moments(beliefs)
        key_columns = {
            name: pa.repeat(self._matches[name][0], len(users))
            for name in ("tag", "slice")
        }
        return pa.table(
            {
                **key_columns,
                "user_id": users,
                "mu": mu,
                "sigma": np.sqrt(variance),
                **more,
            }
        )


def _compute_next_seats(exit_ratings: DataFrame, model: SkillSettings) -> DataFrame:
    """Compute the next iteration's initial ratings, recording how much each changed in ``moved``.

    Dividing a player's exit rating by their drift-adjusted initial rating gives the slice's evidence
    as a Gaussian. Multiplying the updated initial rating by this evidence predicts the next slice's initial rating.
    If the initial rating is unchanged, the prediction equals the exit rating. Each player has at most one
    row per slice, regardless of how many matches they played.
    """
    slice_columns = [
        "slice",
        "games",
        "precision",
        "seat_mu",
        "seat_sigma",
        "mu",
        "sigma",
    ]

    def propagate_ratings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, row_counts in rebatch_by_player(batches):
            slice_ids, games, tolerance, old_mu, old_sigma, exit_mu, exit_sigma = (
                np.asarray(batch[name]) for name in slice_columns
            )
            positions = get_chain_positions(row_counts)
            drift = games * model.tau**2
            prior = from_moments(old_mu, old_sigma**2 + drift)
            evidence = from_moments(exit_mu, exit_sigma**2) - prior
            updated_prior = GaussianChains(positions).along(
                prior, evidence, (1.0, 0.0, np.roll(drift, -1))
            )
            mu, variance = to_moments(add_variance(updated_prior, -drift))
            error = np.max(
                [np.abs(mu - old_mu), np.abs(np.sqrt(variance) - old_sigma), tolerance],
                axis=0,
            )
            columns = [
                *batch.select(PLAYER_KEY).columns,
                slice_ids,
                mu,
                np.sqrt(variance),
                error,
            ]
            yield from pa.table(
                columns, [*PLAYER_KEY, "slice", "mu", "sigma", "moved"]
            ).to_batches()

    # Spark sorts fastest when the leading sort key has high cardinality.
    return (
        exit_ratings.repartition(*PLAYER_KEY)
        .sortWithinPartitions("user_id", "tag", *slice_columns)
        .mapInArrow(propagate_ratings, SEATS_SCHEMA)
    )


def rebatch_by_player(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch rows sorted by ``PLAYER_KEY`` on player boundaries, yielding each table and its per-player row counts."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        key_changed = pc.or_(
            *(pc.not_equal(table[name][1:], table[name][:-1]) for name in PLAYER_KEY)
        )
        offsets = np.append(0, np.flatnonzero(key_changed.to_numpy()) + 1)
        if offsets[-1]:
            yield table.slice(0, offsets[-1]), np.diff(offsets)
        remainder = table.slice(offsets[-1]).to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder), np.array([sum(map(len, remainder))])

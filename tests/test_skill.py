"""Tests for rating individual matches and replaying full contest histories."""

from __future__ import annotations

import logging
import math
from dataclasses import replace
from itertools import accumulate
from statistics import NormalDist, fmean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from greenhorn import SkillSettings
from greenhorn.functions.numeric import normal_cdf
from greenhorn.operators.contests import explode_entries
from greenhorn.operators.skill import gaussians, ratings
from greenhorn.operators.skill.gaussians import (
    GaussianChains,
    from_moments,
    to_moments,
    get_chain_positions,
    add_variance,
)
from greenhorn.operators.skill.match import rate_sequentially, rate_matches
from greenhorn.operators.skill.replay import replay_contests, rebatch_by_player
from greenhorn.operators.skill.schedule import assign_slices, build_matches
from greenhorn.queries import DEFAULTS
from greenhorn.queries.ratings import rating_history, skill_ratings_parallel
from tests import brute_force
from tests.brute_force import PRIOR, UNRATED
from tests.compare import assert_tables_equal, to_sorted_tuples
from tests.expected import ExpectedResults
from tests.sites import create_contests_df, day


def rate(players, ranks=(1, 2)) -> list[tuple[float, float]]:
    """Return each player's (mu, sigma) after one match, asserting that the update converged."""
    mu, sigma = np.array(players).T
    result = rate_matches(
        from_moments(mu, sigma**2),
        np.array(ranks),
        np.array([len(mu)]),
        SkillSettings(),
    )
    assert result.settled.all()
    mu, variance = to_moments(result.beliefs)
    return list(zip(mu, np.sqrt(variance)))


@pytest.mark.parametrize(
    ("ranks", "expected"),
    [
        ([1, 2], [(29.5929, 7.1484), (20.4071, 7.1484)]),
        ([1, 1], [(25.0, 6.4644), (25.0, 6.4644)]),
        ([1, 2, 3], [(32.0554, 6.6135), (25.0, 6.1784), (17.9446, 6.6135)]),
        ([1, 2, 2], [(30.3698, 6.6997), (22.3036, 5.9661), (22.3266, 5.9749)]),
    ],
)
def test_new_player_ratings_match_known_values(ranks, expected):
    np.testing.assert_allclose(rate([PRIOR] * len(ranks), ranks), expected, atol=1e-4)


@given(
    st.lists(
        st.tuples(st.floats(5, 45), st.floats(0.5, 9), st.booleans()),
        min_size=2,
        max_size=8,
    )
)
def test_rating_update_equals_full_covariance_moment_matching(entries):
    players = [(mu, sigma) for mu, sigma, _ in entries]
    ranks = list(accumulate(rank_step for *_, rank_step in entries))
    np.testing.assert_allclose(
        rate(players, ranks), brute_force.rate_match(players, ranks), atol=1e-5
    )


@pytest.mark.parametrize(
    ("players", "ranks"),
    [
        ([(-500.0, 0.5), (500.0, 0.5)], [1, 2]),
        ([(500.0, 0.5), (-500.0, 0.5), (0.0, 8.0)], [1, 1, 2]),
        ([(float(mu), 1.0) for mu in range(300)], range(300)),
        ([PRIOR] * 3000, [position // 100 for position in range(3000)]),
    ],
    ids=["huge upset", "impossible draw", "everybody upset", "crowd with ties"],
)
def test_ratings_stay_finite_for_large_and_unbalanced_matches(players, ranks):
    for (_, prior_sigma), (mu, sigma) in zip(
        players, rate(players, ranks), strict=True
    ):
        assert math.isfinite(mu)
        assert 0 < sigma <= math.hypot(prior_sigma, SkillSettings.tau)


def test_normal_cdf_column_matches_stdlib(spark):
    points = [-40.0, -7.5, -7.0, -1.3, 0.0, 0.2, 3.0, 9.0, 40.0]
    actual = spark.createDataFrame([(x,) for x in points], "x double").select(
        "x", normal_cdf(col("x"))
    )
    assert dict(actual.collect()) == pytest.approx(
        {x: NormalDist().cdf(x) for x in points}, abs=1e-14
    )


def test_spark_duel_ratings_match_python_in_extreme_tails(spark):
    opponents = {2: (-400.0, 1.0), 3: (20.0, 3.0), 4: (90.0, 0.7), 5: (400.0, 1.0)}
    history_rows = [
        ("t", 1, 1, *PRIOR),
        *(("t", user, 0, *rating) for user, rating in opponents.items()),
    ]
    history = spark.createDataFrame(
        history_rows, "tag string, user_id bigint, week bigint, mu double, sigma double"
    )
    duels = spark.createDataFrame(
        [(user, "t", 1, 1, user, True) for user in opponents],
        "id bigint, tag string, week bigint, winner_id bigint, asker_id bigint, asker_rated boolean",
    )

    actual = [
        row[4:]
        for row in to_sorted_tuples(ratings.rate_duels(duels, history, SkillSettings()))
    ]

    np.testing.assert_allclose(
        actual,
        [np.ravel(rate([PRIOR, rating])) for rating in opponents.values()],
        atol=1e-7,
    )


def test_replay_handles_askers_duplicate_entries_and_skipped_contests(spark, scratch):
    contests = create_contests_df(
        spark,
        {"rank_id": [2, 1, 2], "asked": day(8), "asker_id": 1, "accept_id": 99},
        {"rank_id": [1], "asked": day(1), "asker_id": 9, "accept_id": 1},
        {"rank_id": [1], "asked": day(1), "asker_id": 3, "accept_id": 1},
        {"rank_id": [4], "asked": day(2)},
        {"rank_id": [3, 4], "asked": day(372)},
    )
    initial_ratings = ratings.starting_ratings(
        explode_entries(contests), DEFAULTS.skill
    )

    history = to_sorted_tuples(
        replay_contests(contests, initial_ratings, DEFAULTS, scratch)
    )

    after_unrated_asker, _ = rate([PRIOR, UNRATED])
    after_rated_asker, _ = rate([after_unrated_asker, PRIOR])
    _, middle_entry, last_entry = rate([PRIOR, after_rated_asker, PRIOR], [1, 2, 3])
    assert after_unrated_asker == pytest.approx((26.0129, 7.6737), abs=1e-4)
    assert [row[:3] for row in history] == [("t", 1, 0), ("t", 1, 1), ("t", 2, 1)]
    expected = [after_rated_asker, middle_entry, last_entry]
    np.testing.assert_allclose(
        [row[3:] for row in history], expected, rtol=0, atol=1e-8
    )


def test_batched_rating_of_long_series_equals_per_match_updates():
    players = np.random.default_rng(1).permuted(np.tile([0, 1], (1200, 1)), axis=1)
    expected = [PRIOR, PRIOR]
    for winner, loser in players:
        expected[winner], expected[loser] = brute_force.rate_match(
            [expected[winner], expected[loser]], [1, 2]
        )

    skills = from_moments(np.full(2, PRIOR[0]), np.full(2, PRIOR[1] ** 2))
    ranks = np.tile([1, 2], len(players))
    rate_sequentially(
        skills,
        players.ravel(),
        ranks > 0,
        ranks,
        np.full(len(players), 2),
        SkillSettings(),
    )

    mu, variance = to_moments(skills)
    np.testing.assert_allclose(
        np.column_stack([mu, np.sqrt(variance)]), expected, rtol=0, atol=1e-6
    )


def test_gaussian_chains_use_fewer_products_than_elements(monkeypatch):
    product_counts = []
    original_joined = gaussians._joined
    monkeypatch.setattr(
        gaussians,
        "_joined",
        lambda a, b: product_counts.append(a.shape[1]) or original_joined(a, b),
    )
    positions = get_chain_positions(np.array([1, 2, 3, 1000, 1, 64, 65]))
    priors, evidence = np.random.default_rng(1).uniform(0.1, 2, (2, len(positions), 2))

    actual = GaussianChains(positions).along(priors, evidence, (1.0, 0.0, 0.3))

    expected = priors.copy()
    for i in np.flatnonzero(positions):
        expected[i] = add_variance(expected[[i - 1]] + evidence[i - 1], 0.3)
    np.testing.assert_allclose(actual, expected, rtol=1e-12)
    assert sum(product_counts) < len(positions)


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 100])
def test_player_history_is_not_split_across_batches(batch_rows):
    table = pa.table({"tag": list("aaaabbab"), "user_id": [1, 1, 1, 1, 1, 1, 2, 3]})
    batches, lengths = zip(*rebatch_by_player(table.to_batches(batch_rows)))
    assert pa.concat_tables(batches) == table
    assert np.concatenate(lengths).tolist() == [4, 2, 1, 1]


def test_unconverged_match_is_logged(spark, scratch, caplog):
    contests = create_contests_df(spark, {"rank_id": [1, 2]}, {"rank_id": [3, 4, 5, 6]})
    settings = replace(DEFAULTS, skill=SkillSettings(max_sweeps=2))
    entries = explode_entries(contests)

    history = replay_contests(
        contests, ratings.starting_ratings(entries, settings.skill), settings, scratch
    )
    ratings.rate_contests(entries, history, settings, scratch)

    assert (
        caplog.text.count(
            "matches did not settle within 2 sweeps: 1 in t from contest 1 on"
        )
        == 2
    )


@pytest.mark.parametrize(
    ("tolerance", "error"), [(1e-6, 1e-5), (SkillSettings.tolerance, 1e-3)]
)
def test_sliced_replay_converges_to_sequential_replay(
    odd_tables, odd_site, scratch, caplog, tolerance, error
):
    caplog.set_level(logging.INFO, "greenhorn")
    settings = replace(
        DEFAULTS, skill=SkillSettings(slice_entries=4, tolerance=tolerance)
    )
    num_slices = (
        sum(
            len(contest["rank"])
            for contest in odd_site.rows("tagged_contests")
            if contest["tag"] == "c"
        )
        / 4
    )

    history = replay_contests(
        odd_tables.question_contests, odd_tables.starting_ratings, settings, scratch
    )

    assert_tables_equal(history, odd_site.table("rating_history"), absolute=error)
    assert 1 < caplog.text.count("rating pass") < num_slices / 2


def test_each_tag_in_large_sample_is_split_across_tasks_by_default(
    spark, samples, rating_tasks
):
    site = ExpectedResults(str(samples / "sf0.1"))
    assert_tables_equal(
        rating_history(spark, site.folder), site.table("rating_history"), absolute=1e-4
    )
    assert min(rating_tasks.values()) >= 2 and max(rating_tasks.values()) == 4


def test_skewed_tag_is_split_into_bounded_slices(spark, scratch):
    contests = create_contests_df(
        spark,
        *[{"rank_id": [1, 2], "tags": ["big"]}] * 500,
        {"rank_id": [1, 2], "tags": ["small"]},
    )
    matches = assign_slices(
        build_matches(contests, DEFAULTS), SkillSettings(slice_entries=100), scratch
    )
    assert to_sorted_tuples(matches.groupBy("tag", "slice").count()) == [
        *(("big", n, 50) for n in range(10)),
        ("small", 0, 1),
    ]


def test_long_history_matches_sequential_replay_without_extra_passes(
    spark, scratch, caplog
):
    caplog.set_level(logging.INFO, "greenhorn")
    matches = np.random.default_rng(1).permuted(
        np.tile(np.arange(200), (10_000, 1)), axis=1
    )[:, :4]
    contests = create_contests_df(
        spark, *({"rank_id": players} for players in matches.tolist())
    )
    initial_ratings = ratings.starting_ratings(
        explode_entries(contests), DEFAULTS.skill
    )

    history = to_sorted_tuples(
        replay_contests(contests, initial_ratings, DEFAULTS, scratch)
    )

    skills = from_moments(np.full(200, PRIOR[0]), np.full(200, PRIOR[1] ** 2))
    ranks = np.tile([1, 2, 3, 4], len(matches))
    rate_sequentially(
        skills,
        matches.ravel(),
        ranks > 0,
        ranks,
        np.full(len(matches), 4),
        SkillSettings(),
    )
    mu, variance = to_moments(skills)
    assert caplog.text.count("rating pass") == 3
    np.testing.assert_allclose(
        [row[3:] for row in history],
        np.column_stack([mu, variance**0.5]),
        rtol=0,
        atol=1e-6,
    )


def test_approx_ratings_are_independent_of_parallelism(
    spark, odd_site, with_conf, monkeypatch
):
    baseline = to_sorted_tuples(
        skill_ratings_parallel(spark, odd_site.folder, slice_entries=80)
    )
    monkeypatch.setattr("greenhorn.operators.partitioning.cores", lambda spark: 1)
    with_conf({"spark.sql.shuffle.partitions": "1"})
    assert (
        to_sorted_tuples(
            skill_ratings_parallel(spark, odd_site.folder, slice_entries=80)
        )
        == baseline
    )


@pytest.mark.parametrize("slice_entries", [40, 20])
def test_approx_ratings_are_close_to_exact_ratings(spark, odd_site, slice_entries):
    exact = {
        (row["tag"], row["user_id"]): row for row in odd_site.rows("skill_feature")
    }

    actual = skill_ratings_parallel(
        spark, odd_site.folder, slice_entries=slice_entries
    ).collect()

    assert sorted((row.tag, row.user_id) for row in actual) == sorted(exact)
    for column in ("mu", "sigma", "ts"):
        errors = [
            abs(row[column] - exact[row.tag, row.user_id][column]) for row in actual
        ]
        assert fmean(errors) < 0.1
        assert max(errors) < 1

"""Tests for time windows and the votes included in early scores and labels."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from greenhorn import Settings
from greenhorn.queries import DEFAULTS
from greenhorn.reports.experts import compute_days_to_expert
from tests.compare import to_sorted_tuples
from tests.sites import ACCEPT, BOOKMARK, DOWN, BASE_TIMESTAMP, SiteBuilder, day

ONE_MICROSECOND = timedelta(microseconds=1)


def test_cutoffs_are_derived_from_run_date():
    settings = Settings(date(2010, 12, 2))
    assert (settings.signup_cutoff, settings.activity_cutoff) == (
        date(2009, 3, 12),
        date(2009, 7, 10),
    )
    assert settings.weeks == range(49)


def test_week_is_complete_when_activity_cutoff_reaches_its_last_day():
    assert [
        Settings(date(2010, 12, day_of_month)).last_week for day_of_month in (27, 28)
    ] == [51, 52]
    assert Settings(date(2009, 1, 1)).last_week == -1


def test_rejects_period_longer_than_horizon():
    with pytest.raises(ValueError, match="period_days"):
        replace(DEFAULTS, period_days=601)


def test_days_since_signup_are_truncated_toward_zero(tables_of):
    site = SiteBuilder()
    signup = datetime(2008, 11, 1, 15)
    user = site.user(signup)
    for days, microseconds in [(-1, 0), (-1, 1), (1, -1), (1, 0), (601, -1), (601, 0)]:
        site.answer(0, user, signup + timedelta(days) + microseconds * ONE_MICROSECOND)
    assert to_sorted_tuples(tables_of(site).cohort_answers.select("span")) == [
        (0,),
        (0,),
        (1,),
        (600,),
    ]


def test_user_at_signup_cutoff_is_observed_for_full_horizon(tables_of):
    site = SiteBuilder()
    cutoff = datetime(2009, 4, 11)
    last_user = site.user(cutoff)
    late_user = site.user(cutoff + ONE_MICROSECOND)
    for user in (last_user, late_user):
        horizon_end = cutoff + timedelta(601) - ONE_MICROSECOND
        site.vote(site.answer(0, user, horizon_end), horizon_end)
    assert to_sorted_tuples(
        tables_of(site).answer_totals.select("owner_user_id", "span", "score600")
    ) == [(last_user, 600, 1)]


def test_vote_windows_are_relative_to_signup(tables_of):
    site = SiteBuilder()
    answer = site.answer(0, site.user(), day(10))
    for offset in (-1, 2, 120, 121, 600, 601):
        site.vote(answer, day(offset))
    site.vote(answer, day(12), DOWN)
    site.vote(answer, day(11), BOOKMARK)
    site.vote(answer, day(300), ACCEPT, times=2)

    def get_totals(settings):
        return to_sorted_tuples(
            tables_of(site, settings).answer_totals.select(
                "score120", "score600", "acception"
            )
        )

    assert get_totals(DEFAULTS) == [(1, 3, 2)]
    assert get_totals(replace(DEFAULTS, period_days=30, horizon_days=200)) == [
        (0, 2, 0)
    ]


def test_label_requires_at_least_one_vote_in_tag(tables_of):
    site = SiteBuilder(a=1, b=1)
    question = site.question("a|b|a")
    unvoted_user = site.user()
    accepted_user = site.user()
    downvoted_user = site.user()
    site.answer(question, unvoted_user)
    site.vote(site.answer(question, accepted_user), BASE_TIMESTAMP, ACCEPT)
    site.vote(
        site.answer(site.question("b"), downvoted_user), BASE_TIMESTAMP, DOWN, times=2
    )
    site.vote(
        site.answer(site.question("a", community=True), unvoted_user), BASE_TIMESTAMP
    )
    site.vote(site.answer(question, unvoted_user, community=True), BASE_TIMESTAMP)

    labels = tables_of(site).expert_scores.select("owner_user_id", "tag", "score600")
    assert to_sorted_tuples(labels) == [
        (accepted_user, "a", 0),
        (accepted_user, "b", 0),
        (downvoted_user, "b", -2),
    ]


def test_expert_can_fall_back_below_threshold(tables_of):
    site = SiteBuilder(a=1)
    user = site.user()
    answer = site.answer(site.question("a"), user)
    site.vote(answer, day(5), times=101)
    site.vote(answer, day(5), DOWN, times=2)
    site.vote(answer, day(130), times=4)
    site.vote(answer, day(200), DOWN, times=10)

    tables = tables_of(site)
    actual = compute_days_to_expert(
        tables.tagged_answers, tables.corpus.votes, DEFAULTS
    )
    assert to_sorted_tuples(actual) == [("a", user, 130, 103, 93, False)]

"""Tests that compare reports and audits on small synthetic sites with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from greenhorn import queries
from tests.compare import to_sorted_tuples
from tests.sites import DOWN, SiteBuilder, day

QUERIES = queries.get_entry_points()
ANN, BOB, CY, DEE = 1, 2, 3, 4


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a query on the site below. Dee signs up on day 40, all other users on day 0.

    Week 0, tags a and b: Ann (100 votes), Bob (2 up, 1 down later), Cy (none). Bob's answer is accepted.
    Week 1, tag a: Ann (5 votes), and Ann again two weeks later (none). Ann's first answer is accepted.
    Week 6, tag a: Bob (120 votes), Dee (3), Ann (1).
    """
    site = SiteBuilder(a=30_000, b=20_000, quiet=15_000)
    for signup_day in (0, 0, 0, 40):
        site.user(day(signup_day))

    def add_answer(
        question: int,
        author: int,
        posted_day: int,
        votes: int,
        body: str = "<p>one two</p>",
    ) -> int:
        post_id = site.answer(question, author, day(posted_day), body)
        site.vote(post_id, day(posted_day), times=votes)
        return post_id

    first_question = site.question("a|b", day(1))
    second_question = site.question("a", day(8))
    third_question = site.question("a", day(43))
    add_answer(first_question, ANN, 1, 100)
    accepted_answer = add_answer(first_question, BOB, 1, 2)
    site.accept(first_question, accepted_answer)
    site.vote(accepted_answer, day(9), DOWN)
    add_answer(first_question, CY, 1, 0)
    site.accept(second_question, add_answer(second_question, ANN, 8, 5))
    add_answer(second_question, ANN, 22, 0)
    add_answer(third_question, BOB, 43, 120)
    add_answer(third_question, DEE, 43, 3)
    add_answer(third_question, ANN, 43, 1, "<p>one two three four</p>")
    input_dir = site.write(tmp_path_factory.mktemp("reports"))
    return lambda name, condition="true": to_sorted_tuples(
        QUERIES[name](spark, input_dir).filter(condition)
    )


def test_cohort_funnel_drops_unvoted_and_occasional_answerers(report):
    assert report("cohort_funnel") == [
        ("a", 4, 3, 2, 1, 1, 0.5),
        ("b", 3, 2, 1, 0, 0, 0.0),
        ("quiet", 0, 0, 0, 0, 0, None),
    ]


def test_expert_overlap_counts_experts_in_either_tag(report):
    assert report("expert_tag_overlap") == [("a", "b", 2, 1, 0.5)]


def test_expert_rate_report_uses_lower_median_per_month(report):
    assert report("expert_rate_by_signup_month") == [
        ("a", date(2008, 7, 1), 2, 2, 1.0, 113.5, 106),
        ("a", date(2008, 9, 1), 1, 0, 0.0, 3.0, 3),
        ("b", date(2008, 7, 1), 2, 1, 0.5, 50.5, 1),
    ]


def test_shorter_observation_period_includes_fewer_answers(report):
    longer_period_rows = [(days, "a", ANN, 4, 106, 1.25, 106) for days in (60, 90, 120)]
    assert report("observation_period_sweep") == [
        (30, "a", ANN, 3, 105, 1.0, 106),
        *longer_period_rows,
    ]


def test_contest_volume_includes_every_week_for_every_tag(report):
    assert len(report("weekly_contest_volume")) == 3 * 53
    assert report(
        "weekly_contest_volume", "tag = 'a' AND contests + users_judged > 0"
    ) == [
        ("a", 0, date(2008, 7, 31), date(2008, 8, 6), 1, 3, 1, 0),
        ("a", 1, date(2008, 8, 7), date(2008, 8, 13), 1, 2, 1, 0),
        ("a", 6, date(2008, 9, 11), date(2008, 9, 17), 1, 3, 0, 0),
        ("a", 17, date(2008, 11, 27), date(2008, 12, 3), 0, 0, 0, 2),
        ("a", 22, date(2009, 1, 1), date(2009, 1, 7), 0, 0, 0, 1),
    ]


def test_lookahead_audit_counts_answers_and_votes_after_week_end(report):
    assert report("contest_lookahead_audit", "tag = 'a'") == [
        ("a", 0, 3, 0, 103, 1, 1 / 103),
        ("a", 1, 2, 1, 5, 0, 0.0),
        ("a", 6, 3, 0, 124, 0, 0.0),
    ]


def test_acceptance_by_rank_counts_best_entry_of_accepted_user(report):
    assert report("acceptance_by_rank") == [
        ("a", 1, 1, 0.5),
        ("a", 2, 1, 0.5),
        ("b", 2, 1, 1.0),
    ]


def test_self_loop_counts_toward_in_degree_and_out_degree(report):
    assert report("graph_nodes", "tag = 'a'") == [
        ("a", ANN, 0, 3, 3, 3, 3),
        ("a", BOB, 0, 3, 1, 3, 1),
        ("a", CY, 0, 0, 2, 0, 2),
        ("a", DEE, 6, 1, 1, 1, 1),
    ]


def test_graph_growth_is_cumulative_and_self_loop_node_is_not_a_sink(report):
    sizes = [(3, 3, 0, 3, 1), *[(3, 4, 1, 4, 0)] * 5, *[(4, 7, 1, 7, 0)] * 47]
    assert report("graph_growth", "tag = 'a'") == [
        ("a", week, *size) for week, size in enumerate(sizes)
    ]


def test_link_audit_detects_each_violation_type(spark, tmp_path):
    site = SiteBuilder()
    user = site.user(day(5))
    valid_question = site.question("t", day(6), user, answers=2)
    invalid_question = site.question("t", day(6), None, answers=None)
    answer = site.answer(valid_question, user, day(7))
    site.answer(valid_question, user, day(4))
    site.answer(-1, 99, day(1))
    for question in (valid_question, invalid_question):
        site.accept(question, answer)
    for post_id, vote_count in ((answer, 1), (valid_question, 1), (-5, 2)):
        site.vote(post_id, day(8), times=vote_count)
    for author in (user, None, 99):
        site.comment(author, day(8))

    assert to_sorted_tuples(
        QUERIES["corpus_link_audit"](spark, site.write(tmp_path))
    ) == [
        ("answer_before_question", 3, 1),
        ("answer_before_signup", 3, 1),
        ("answer_without_question", 3, 1),
        ("answer_without_user", 3, 1),
        ("comment_without_user", 3, 2),
        ("question_bad_accept", 2, 1),
        ("question_stale_count", 2, 1),
        ("question_without_user", 2, 1),
        ("vote_without_post", 4, 2),
    ]


def test_catalogue_audit_assigns_first_matching_status(spark, tmp_path):
    site = SiteBuilder(right=2, stale=4, unused=3, zero=0)
    for tags in ("right|stale|right|", "right| stale", None):
        site.question(tags)

    assert to_sorted_tuples(
        QUERIES["tag_catalogue_audit"](spark, site.write(tmp_path))
    ) == [
        (" stale", None, 1, None, "unlisted"),
        ("right", 2, 2, 1.0, "current"),
        ("stale", 4, 1, 0.25, "differs"),
        ("unused", 3, 0, 0.0, "unused"),
        ("zero", 0, 0, None, "current"),
    ]

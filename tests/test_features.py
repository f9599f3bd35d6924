"""Tests for the activity features and the order statistics they use."""

from __future__ import annotations

import random
from itertools import accumulate
from statistics import median_low

import pytest

from greenhorn.operators.ordering import compute_lower_median, with_prefix_sum
from tests.compare import to_sorted_tuples
from tests.sites import SiteBuilder, day


def test_activity_features_match_hand_computed_values(tables_of):
    site = SiteBuilder(
        top=99_999, near=10_001, **{f"other{i}": 20_000 for i in range(9)}
    )
    on_tag_question = site.question("top|near")
    related_question = site.question("near")
    user, occasional_user = site.user(), site.user()
    answers = [(1, 0, "a b"), (2, 10, "a b c d"), (3, 20, "a a"), (10, 30, None)]
    for score, span, body in answers:
        site.vote(
            site.answer(on_tag_question, user, day(span), body), day(span), times=score
        )
    site.vote(site.answer(related_question, user, day(100)), day(100), times=4)
    for span in (2, 7, 121):
        site.question(None, day(span), user)
    for _ in range(2):
        site.vote(site.answer(on_tag_question, occasional_user), day(0), times=500)

    (row,) = tables_of(site).activity_features.collect()

    def get_answer_stats(measure: str) -> list:
        return [row[f"{agg}_a_{measure}"] for agg in ("avg", "max", "sum", "med")]

    assert (row.tag, row.id, row.expert_score, row.cnt_a) == ("top", user, 16, 4)
    assert get_answer_stats("score") == [4, 10, 16, 2]
    assert get_answer_stats("span") == [15, 30, 60, 10]
    assert get_answer_stats("entro") == [0.75, 2, 3, 0]
    assert get_answer_stats("cnt") == [2.25, 4, 9, 2]
    assert get_answer_stats("len") == [2, 4, 8, 1]
    assert (
        row.cnt_t,
        row.sum_t_score,
        row.max_t_score,
        row.sum_t_span,
        row.max_t_span,
    ) == (4.5, 18, 10, 110, 50)
    assert (row.cnt_q, row.sum_q_span, row.max_q_span) == (2, 4.5, 7)
    assert (row.cnt_c, row.sum_c_span, row.max_c_span) == (None, None, None)


@pytest.mark.parametrize("bucket_width", [0.001, 0.7, 1000.0])
def test_lower_median_is_exact_for_any_bucket_width(spark, bucket_width):
    rng = random.Random(1)
    groups = {
        size: [round(rng.gauss(0, 2), size % 3) + 0.0 for _ in range(size)]
        for size in range(1, 60)
    }
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        "key int, x double",
    )
    actual = to_sorted_tuples(compute_lower_median(df, ["key"], "x", bucket_width))
    assert actual == [(key, median_low(values)) for key, values in groups.items()]


def test_prefix_sum_accumulates_across_range_boundaries(spark, scratch):
    amounts = {"hot": [i % 7 for i in range(900)], "cold": [5, 0, 2], "single": [4]}
    rows = [
        (key, position, amount)
        for key, values in amounts.items()
        for position, amount in enumerate(values)
    ]
    rows = spark.createDataFrame(rows[::-1], "key string, at int, amount bigint")

    actual_df = with_prefix_sum(rows, ["key"], ["at"], "amount", scratch).select(
        "key", "at", "before", "total"
    )

    assert to_sorted_tuples(actual_df) == sorted(
        (key, position, prefix_sum, sum(values))
        for key, values in amounts.items()
        for position, prefix_sum in enumerate(accumulate(values[:-1], initial=0))
    )

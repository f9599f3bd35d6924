"""Tests that approximate aggregations stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, expr, lit

from greenhorn.operators.features import METRIC_COLUMNS
from greenhorn.queries import DEFAULTS
from greenhorn.queries.contests import roster_growth_approx
from greenhorn.queries.features import answer_medians_approx, tag_quantiles_approx
from greenhorn.reports import sketches


def compute_rank_error(
    values: list[float], estimate: float, target_rank: float
) -> float:
    """Return the distance from ``target_rank`` to the nearest 1-based rank of ``estimate`` in the sorted values."""
    ordered = sorted(values)
    min_rank = bisect_left(ordered, estimate - 1e-9) + 1
    max_rank = bisect_right(ordered, estimate + 1e-9)
    assert min_rank <= max_rank, f"{estimate} is not one of the values"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def group_on_tag_answers(site, *key_cols: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in site.rows("answer_activity"):
        if row["weight"] == 1:
            groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


def test_approx_medians_are_middle_values(spark, odd_site):
    groups = {
        key: rows
        for key, rows in group_on_tag_answers(odd_site, "tag", "owner_user_id").items()
        if len(rows) >= 3
    }

    actual = answer_medians_approx(spark, odd_site.folder).collect()

    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for row in actual:
        for metric, column in METRIC_COLUMNS.items():
            values = [answer[column] for answer in groups[row[:2]]]
            assert (
                compute_rank_error(values, row[f"med_a_{metric}"], (row.cnt_a + 1) / 2)
                <= 0.5
            )


def test_tag_quantiles_are_within_rank_error_bound(spark, odd_site):
    groups = group_on_tag_answers(odd_site, "tag")

    actual = tag_quantiles_approx(spark, odd_site.folder).collect()

    assert len({row[:3] for row in actual}) == len(actual) == len(groups) * 5 * 6
    for tag, metric, pct, num_answers, estimate in actual:
        values = [answer[metric] for answer in groups[tag,]]
        assert num_answers == len(values)
        assert (
            compute_rank_error(values, estimate, num_answers * pct / 100)
            <= 1 + 0.005 * num_answers
        )


def test_sketches_for_high_volume_user_merge_within_error_bound(spark):
    num_answers = 200_000
    permuted_id = col("id") * 7919 % num_answers
    columns = {"tag": lit("t"), "owner_user_id": lit(1), "weight": lit(1.0)}
    activity = spark.range(0, num_answers, 1, 16).withColumns(
        columns | dict.fromkeys(METRIC_COLUMNS.values(), permuted_id)
    )

    (medians,) = sketches.estimate_answer_medians(activity, DEFAULTS).collect()

    assert medians[3:] == pytest.approx([num_answers / 2] * 5, abs=0.001 * num_answers)


def test_counts_weekly_and_cumulative_distinct_answerers(spark, odd_site):
    entries = defaultdict(list)
    for row in odd_site.rows("contest_entrants"):
        if 0 <= row["week"] <= 52:
            entries[row["tag"], row["week"]].append(row["user_id"])

    actual = roster_growth_approx(spark, odd_site.folder).collect()

    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(users)) for key, users in entries.items()
    )
    for row in actual:
        cumulative_users = {
            user for week in range(row.week + 1) for user in entries[row.tag, week]
        }
        assert (row.week_users, row.users_so_far) == (
            len(set(entries[row[:2]])),
            len(cumulative_users),
        )


def test_cumulative_count_deduplicates_users_across_large_weeks(spark):
    entries = spark.range(300_000).select(
        array(lit("t")).alias("tags"),
        expr("date_add(DATE '2008-07-31', int(7 * (id div 100000)))").alias(
            "creation_date"
        ),
        expr("id % 100000 + 50000 * (id div 100000)").alias("user_id"),
    )
    actual = (
        sketches.estimate_distinct_answerers(entries, DEFAULTS)
        .orderBy("week")
        .collect()
    )
    assert [row.week_users for row in actual] == pytest.approx([100_000] * 3, rel=0.02)
    assert [row.users_so_far for row in actual] == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.02
    )

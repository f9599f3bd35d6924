"""Tests for top tag selection and tag similarity."""

from __future__ import annotations

from dataclasses import replace

from greenhorn.queries import DEFAULTS
from tests.compare import to_sorted_tuples
from tests.sites import SiteBuilder


def test_top_tag_ties_are_broken_by_code_point(tables_of):
    tables = tables_of(
        SiteBuilder(b=5, a=5, B=5, most=9, least=0), replace(DEFAULTS, top_k=3)
    )
    assert to_sorted_tuples(tables.top_tags.select("place", "tag")) == [
        (1, "most"),
        (2, "B"),
        (3, "a"),
    ]
    assert list(tables.top_tag_counts) == ["most", "B", "a"]


def test_tags_match_only_exact_tokens(tables_of):
    site = SiteBuilder(**{"c": 3, "c#": 2, "": 1})
    for tags in (None, "", "|", "c++", " c", "C", "cc#"):
        site.question(tags)
    matching_id = site.question("c#||c|c#|")
    assert to_sorted_tuples(tables_of(site).top_tag_questions.select("id", "tags")) == [
        (matching_id, ["c", "c#"])
    ]


def test_weights_are_rounded_half_up_and_must_exceed_thresholds(tables_of):
    counts = {
        "fifth": (80, 400),
        "above": (81, 400),
        "bar": (160, 400),
        "half": (201, 400),
        "all": (1999, 2000),
    }
    site = SiteBuilder(top=99_999, rare=10_000, **dict.fromkeys(counts, 10_001))
    single_tag_ids = {}
    for source, (num_cooccurrences, num_questions) in {
        **counts,
        "rare": (9, 10),
    }.items():
        for i in range(num_questions):
            single_tag_ids[source] = site.question(
                f"{source}|top" if i < num_cooccurrences else source
            )
    tables = tables_of(site, replace(DEFAULTS, top_k=1))

    weights = dict(to_sorted_tuples(tables.tag_similarity.select("source", "weight")))
    assert weights == {
        "above": 0.203,
        "bar": 0.4,
        "half": 0.503,
        "all": 1.0,
        "top": 1.0,
    }
    related = dict(to_sorted_tuples(tables.related_questions.select("id", "weight")))
    assert {
        source: related[id] for source, id in single_tag_ids.items() if id in related
    } == {"half": 0.503, "all": 1.0}


def test_related_questions_require_answer_or_comment(tables_of):
    site = SiteBuilder(top=99_999)
    for num_answers, num_comments in [(0, 0), (None, 0), (0, None), (None, None)]:
        site.question("top", answers=num_answers, comments=num_comments)
    site.question("top", community=True)
    active_ids = [
        site.question("top", answers=None, comments=1),
        site.question("top", answers=2, comments=None),
    ]
    assert to_sorted_tuples(tables_of(site).related_questions) == [
        (question, "top", 1.0) for question in active_ids
    ]

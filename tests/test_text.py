"""Tests for answer text cleaning and word metrics. The malformed HTML here is synthetic test data."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from math import log2

import pytest

from greenhorn.operators import quality
from tests.compare import to_sorted_tuples
from tests.sites import EDGE_CASE_BODIES


def answers(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "id bigint, body string")


def cleaned_pass_by_pass(body: str) -> str:
    tag_prefixes = "(kb|co|su|pr|a|bl)"
    text = body.lower()
    for pattern in [
        "\n",
        "<br>|<hr>",
        f"<{tag_prefixes}.*?>.*?</{tag_prefixes}.*?>",
        "<[^><]+>",
        "[,.!?:;\"'()&]",
        " {2,}",
    ]:
        text = re.sub(pattern, " ", text, flags=re.DOTALL)
    return text


@pytest.fixture(scope="module")
def tag_soup() -> list[str]:
    fragments = "< > </ / <a <a> </a> <code> </pre> </bl <p> <br> <BR> <hr <b> a ab Co x1 - . &amp; $1 \\ é".split()
    fragments += [" ", " ", "  ", "\n", "\r", "\t", " ", " ", "🙂"]
    rng = random.Random(3)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)
    ] + EDGE_CASE_BODIES[1:]


def test_plain_text_matches_sequential_regex_reference(spark, tag_soup):
    actual = to_sorted_tuples(quality.extract_plain_text(answers(spark, tag_soup)))
    assert actual == list(enumerate(map(cleaned_pass_by_pass, tag_soup)))


def test_word_frequencies_count_only_ascii_alphabetic_tokens(spark, tag_soup):
    expected = []
    for answer_id, body in enumerate(tag_soup):
        word_counts = Counter(
            token
            for token in cleaned_pass_by_pass(body).split(" ")
            if re.fullmatch("[a-z]+", token)
        )
        expected += [
            (answer_id, word, count, count / word_counts.total())
            for word, count in sorted(word_counts.items())
        ]
    assert (
        to_sorted_tuples(quality.compute_word_frequencies(answers(spark, tag_soup)))
        == expected
    )


def test_content_quality_matches_known_metrics(spark):
    expected_by_body = {
        "<p>The cat, the dog.</p>": (1.5, 4, 3),
        "<p>Use it</p><pre><code>x = 1</code></pre>": (1.0, 2, 2),
        "<p>don't &amp; x2 well-known</p>": (log2(3), 3, 3),
        '<blockquote>one <a href="u">two</a> three</blockquote>': (0.0, 1, 1),
        "go\ton café ok ok": (0.0, 2, 1),
    }
    actual = to_sorted_tuples(quality.content_quality(answers(spark, expected_by_body)))
    assert [row[1:] for row in actual] == [
        pytest.approx(metrics) for metrics in expected_by_body.values()
    ]


def test_content_quality_excludes_bodies_without_words(spark):
    no_words_df = answers(spark, [None, "", "<pre><code>x</code></pre>", "42 é end\r"])
    assert quality.content_quality(no_words_df).isEmpty()
    assert to_sorted_tuples(quality.extract_plain_text(no_words_df))[:2] == [
        (0, None),
        (1, ""),
    ]


def test_long_body_with_unclosed_tags_is_fully_processed_within_time_limit(spark):
    start_time = time.monotonic()
    actual = to_sorted_tuples(
        quality.content_quality(answers(spark, ["<a> word <code> other " * 50_000]))
    )
    assert actual == [(0, 1.0, 100_000, 2)]
    assert time.monotonic() - start_time < 60

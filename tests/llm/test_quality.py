"""Test quality metrics against a Python reference, and the label model against known accuracies and labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from greenhorn.llm import queries
from greenhorn.llm.quality import RULES, QualityRule, estimate_accuracies, score_quality
from tests.llm.texts import EDGE_CASE_ROWS, assert_same_rows, prose, words

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile("[^ \t-\r]+")
    tokens = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def make_mixed_quality_corpus() -> list[tuple]:
    """Return clean documents (IDs below 200) followed by deliberately corrupted ones."""
    corruptions = [
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}x |",
    ]
    corrupted_rows = [
        (seed, " ".join(map(corruptions[seed % 3], words(seed, 80))))
        for seed in range(200, 245)
    ]
    return [(seed, prose(seed, 25 + seed)) for seed in range(200)] + corrupted_rows


def test_metrics_for_edge_case_repetitive_and_long_texts(table, scratch):
    rows = [(100 + n, " ".join("a" * n)) for n in (7, 8, 9, 19, 20)]
    rows += [
        (
            200 + seed,
            "".join(random.Random(seed).choices(["a ", "b ", "a\n", "\n"], k=90)),
        )
        for seed in range(40)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, "x\n \n \nx\nx\r\nx\n"),
        (301, prose(1, 150_000) + " " + prose(1, 50)),
    ]
    assert_same_rows(
        score_quality(table(rows), scratch).select(BASE_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )


def test_base_filter_at_repetition_threshold(table, scratch):
    def make_text_with_repeat(passage_words: int, total_words: int) -> str:
        passage = [f"p{n}" for n in range(passage_words)]
        return " ".join(
            passage
            + [f"w{n}" for n in range(total_words - 2 * passage_words)]
            + passage
        )

    scored_df = score_quality(
        table(
            [(1, make_text_with_repeat(15, 100)), (2, make_text_with_repeat(15, 99))]
        ),
        scratch,
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_repeat_words", "base_failed"),
        [(1, 30, False), (2, 30, True)],
    )


def test_estimates_accuracies_without_labels(table):
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    rng = random.Random(3)

    def sample_votes(label: int) -> list[int]:
        return [
            0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        ]

    rows = [(sample_votes(1 if rng.random() < 0.7 else -1),) for _ in range(20_000)]
    estimate = estimate_accuracies(table(rows, "votes array<int>"), len(accuracies))
    assert estimate.good_share == pytest.approx(0.7, abs=0.02)
    assert estimate.accuracies == pytest.approx(accuracies, abs=0.03)


def test_unreliable_rule_is_outvoted(table, scratch):
    noisy_rule = QualityRule("coin", "n_words % 2 = 0", "n_words % 2 = 1")
    scored_df = score_quality(
        table(make_mixed_quality_corpus()), scratch, rules=[*RULES, noisy_rule]
    )
    assert {row.doc_id for row in scored_df.filter("kept").collect()} == set(range(200))


def test_keeps_all_documents_in_clean_corpus(table, scratch):
    assert (
        score_quality(table(make_mixed_quality_corpus()[:200]), scratch)
        .filter("NOT kept")
        .count()
        == 0
    )


def test_empty_input_returns_no_rows(table, scratch):
    assert score_quality(table([]), scratch).collect() == []


def test_quality_verdicts_on_sample_data(spark, sample_dir, sample_sql):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    documents = sample_sql("SELECT doc_id, text FROM documents")
    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS),
        [compute_expected_metrics(*row) for row in documents],
    )
    assert verdicts_df.filter("base_failed AND kept").count() == 0

    labels = dict(sample_sql("SELECT doc_id, quality FROM labels"))
    labelled_rows = [
        row
        for row in verdicts_df.filter("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labelled_rows) >= 0.98 * len(
        labelled_rows
    )

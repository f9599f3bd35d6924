"""Tests the scanner against naive word matching, and expressions against Python's parser. All texts are synthetic."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from greenhorn.llm import queries
from greenhorn.llm.licenses import NOTICES, Policy, scan_licenses
from greenhorn.llm.licenses.catalogue import IDENTIFIER_TAGS
from greenhorn.llm.licenses.expressions import evaluate
from greenhorn.llm.licenses.scanner import LicenseScanner
from tests.llm.texts import EDGE_CASE_ROWS, assert_same_rows, prose

WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
FRAGMENTS = [
    "cc",
    "CC",
    "by",
    "BY",
    "nc",
    "all rights",
    "reserved",
    "é",
    "x",
    " ",
    " ",
    "-",
    "\n",
    ", ",
    "\xa0",
    "_",
]
LEVELS = {"cc0": 0.0, "mit": 0.2, "gpl": 0.6, "agpl": 0.7}


def find_phrase_matches(text: str | None, phrases) -> list[tuple[str, int, int, int]]:
    """Return ``(phrase, word_index, start, end)`` for each occurrence of a phrase as consecutive words."""
    matches = list(WORD_PATTERN.finditer((text or "").encode().lower()))
    words = [match[0] for match in matches]
    patterns = [(phrase, phrase.encode().split()) for phrase in phrases]
    return [
        (phrase, i, matches[i].start(), matches[i + len(phrase_words) - 1].end())
        for i in range(len(words))
        for phrase, phrase_words in patterns
        if words[i : i + len(phrase_words)] == phrase_words
    ]


def scan_texts(*texts: str) -> list[list[dict]]:
    return (
        LicenseScanner(NOTICES, IDENTIFIER_TAGS, Policy())
        .scan(pa.array(texts))[1]
        .to_pylist()
    )


@dataclass
class Level:
    """Restriction level that models WITH, AND and OR as ``*``, ``&`` and ``|``, which have the same precedence order."""

    value: float

    def __mul__(self, factor: float) -> Level:
        return Level(self.value * factor)

    def __and__(self, other: Level) -> Level:
        return Level(max(self.value, other.value))

    def __or__(self, other: Level) -> Level:
        return Level(min(self.value, other.value))


licences = st.builds(
    str.__add__,
    st.sampled_from(sorted(LEVELS)),
    st.sampled_from(["", " with gcc-exception-3.1"]),
)
expressions = st.recursive(
    licences,
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{} and {}", "{} or {}", "( {} or {} )"]),
        inner,
        inner,
    ),
)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_scanner_finds_all_matches_without_crossing_text_boundaries(texts):
    texts += ["cc", "by cc by CC-BY-NC"]
    for text, findings in zip(texts, scan_texts(*texts), strict=True):
        actual = [
            (finding["phrase"], finding["word"], finding["start"], finding["end"])
            for finding in findings
        ]
        assert sorted(actual) == sorted(find_phrase_matches(text, NOTICES))


@given(expressions)
def test_operator_precedence(expression):
    python_expr = (
        expression.replace("with gcc-exception-3.1", "* 0.5")
        .replace("and", "&")
        .replace("or", "|")
    )
    expected = eval(python_expr, {name: Level(level) for name, level in LEVELS.items()})
    assert (
        evaluate(expression.split(), Policy(relief=0.5)).restriction == expected.value
    )


@given(
    st.lists(st.sampled_from(["(", ")", "and", "or", "with", "mit", "gpl"]), max_size=9)
)
def test_restriction_is_in_range_for_arbitrary_tokens(tokens):
    assert 0 <= evaluate(tokens, Policy()).restriction <= 1


@pytest.mark.parametrize(
    ("line", "expression", "labels", "restriction"),
    [
        ("// SPDX-License-Identifier: MIT", "MIT", ["mit"], 0.2),
        (
            "/* spdx-license-identifier:GPL-2.0+ OR Apache-2.0 */",
            "GPL-2.0+ OR Apache-2.0",
            ["apache-2.0"],
            0.2,
        ),
        (
            "License-Expression: (MIT or ISC) and CC-BY-NC-4.0.",
            "(MIT or ISC) and CC-BY-NC-4.0",
            ["mit", "cc-by-nc-4.0"],
            0.9,
        ),
        (
            "SPDX-License-Identifier: GPL-3.0 WITH GCC-exception-3.1 is it",
            "GPL-3.0 WITH GCC-exception-3.1",
            ["gpl-3.0"],
            0.4,
        ),
        (
            "(SPDX-License-Identifier: LicenseRef-Own)",
            "LicenseRef-Own",
            ["licenseref-own"],
            0.5,
        ),
        ("SPDX-License-Identifier: MIT OR\nISC", "MIT OR", ["unreadable"], 0.5),
        ("SPDX-License-Identifier: " + "(" * 5000, "(" * 5000, ["unreadable"], 0.5),
    ],
    ids=["one", "choice", "both", "exception", "unknown", "cut off", "deep"],
)
def test_parses_license_tags(line, expression, labels, restriction):
    (tag,) = [finding for finding in scan_texts(line)[0] if not finding["is_nested"]]
    assert (tag["expression"], tag["labels"], tag["restriction"]) == (
        expression,
        labels,
        pytest.approx(restriction),
    )


def test_labels_and_scores_for_edge_case_rows(table, scratch):
    notice_cases = [
        (20, "under the GNU Lesser General Public License", ("gpl", "lgpl"), 0.4),
        (
            21,
            f"{prose(1, 200_000)} MIT License. ALL rights\n\treserved",
            ("mit", "reserved"),
            1.0,
        ),
        (
            22,
            "SPDX-License-Identifier: CC-BY-NC-4.0 OR 0BSD",
            ("0bsd", "cc-by", "cc-by-nc"),
            0.0,
        ),
        (23, "a license expression is no tag, and acc by no notice", (), 0.0),
    ]
    rows = [*((*row, (), 0.0) for row in EDGE_CASE_ROWS), *notice_cases]
    result_df = scan_licenses(table(row[:2] for row in rows))
    expected = [
        (
            doc_id,
            len(WORD_PATTERN.findall((text or "").encode().lower())),
            ",".join(labels),
            score,
        )
        for doc_id, text, labels, score in rows
    ]
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_words", "array_join(labels, ',')", "score"),
        expected,
    )


def test_empty_input(table):
    assert scan_licenses(table([])).collect() == []


def test_rejects_duplicate_phrases_after_normalization(table):
    with pytest.raises(ValueError, match="the same ones as another"):
        scan_licenses(table([]), {"cc by": "one", "CC-BY": "other"})


def test_query_on_sample_data(spark, sample_dir, sample_sql):
    rows_by_id = {
        row.doc_id: row for row in queries.license_labels(spark, sample_dir).collect()
    }
    for doc_id, text in sample_sql("SELECT doc_id, text FROM documents"):
        row, matches = rows_by_id.pop(doc_id), find_phrase_matches(
            text, queries.BASE_NOTICES
        )
        starts = [index for _, index, *_ in matches]
        labels = sorted({NOTICES[phrase] for phrase, *_ in matches})
        bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(WORD_PATTERN.findall(text.encode().lower())),
            len(matches),
            *bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert ("mit" in row.labels.split(",")) == ("mit license" in text.lower())
        assert 0 <= row.score <= 1
    assert not rows_by_id

"""Test rule-based URL classification and that the rule index misses no matches. All URLs are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greenhorn.llm import queries
from greenhorn.llm.url_filter import (
    DEFAULT_PATTERNS,
    PatternRule,
    RuleIndex,
    SiteRule,
    classify_urls,
)
from tests.llm.texts import assert_same_rows

PAGES_SCHEMA = "page_id long, url string"
RULES = queries.SITE_RULES + DEFAULT_PATTERNS


def joined_strings(*parts: str):
    return st.lists(st.sampled_from(parts), max_size=6).map("".join)


def find_host_label_offsets(url: str) -> list[int]:
    host = url.partition("/")[0].partition("?")[0].partition("#")[0]
    return [0, *(pos + 1 for pos, character in enumerate(host) if character == ".")]


def matches_pattern(pattern: str, url: str) -> bool:
    """Match a URL without regular expressions by tracking the reachable positions after each pattern symbol."""
    end = len(url)
    positions = set(
        find_host_label_offsets(url) if pattern.startswith("||") else range(end + 1)
    )
    separators = {
        pos
        for pos, character in enumerate(url)
        if character.isascii() and not character.isalnum()
    }
    for symbol in pattern.removeprefix("||").removesuffix("|"):
        if symbol == "*":
            positions = set(range(min(positions, default=end + 1), end + 1))
        elif symbol == "^":
            positions = {pos + 1 for pos in positions & separators} | (
                positions & {0, end}
            )
        else:
            positions = {pos + 1 for pos in positions if url[pos : pos + 1] == symbol}
    return end in positions if pattern.endswith("|") else bool(positions)


@pytest.mark.parametrize("rules_per_pass", [100, 11])
def test_parses_and_classifies_urls(table, rules_per_pass):
    long_path = "/en/" + "x/" * 300_000
    cases = [
        (
            "http://example.net/en/1?q#f",
            "example.net",
            "/en/1",
            "example.net/en/",
            None,
            "allow",
        ),
        (
            "HTTP://WWW.Example.NET/en/",
            "www.example.net",
            "/en/",
            "example.net/en/",
            None,
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", None, "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", None, "block"),
        ("http://net/", "net", "/", "net/", None, "block"),
        ("http://a\n.net/\n", "a\n.net", "/\n", "net/", None, "block"),
        ("http://example.net", "example.net", "", None, None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, None, "allow"),
        ("http://internet/", "internet", "/", None, None, "allow"),
        ("http://a.com/b.net/", "a.com", "/b.net/", None, None, "allow"),
        (
            "x://É.org/fr/casino?to=http://b.net/",
            "É.org",
            "/fr/casino",
            "org/fr/",
            None,
            "allow",
        ),
        (
            "https://Casino-win.example.com/en/",
            "casino-win.example.com",
            "/en/",
            None,
            "^casino^",
            "block",
        ),
        ("https://occasino.com/", "occasino.com", "/", None, None, "allow"),
        ("https://a.com/setup.EXE", "a.com", "/setup.EXE", None, ".exe|", "block"),
        (
            "https://example.net" + long_path,
            "example.net",
            long_path,
            "example.net/en/",
            None,
            "allow",
        ),
        *[
            (url, "", "", None, None, "allow")
            for url in (None, "", "example.net/casino/", "://")
        ],
    ]
    ids = [None, 1, 1, *range(3, len(cases))]
    pages = [(page_id, case[0]) for page_id, case in zip(ids, cases)]
    expected = [(page_id, *case[1:]) for page_id, case in zip(ids, cases)]
    assert_same_rows(
        classify_urls(
            table(pages * 2, PAGES_SCHEMA), RULES, rules_per_pass=rules_per_pass
        ),
        expected * 2,
    )


def test_allow_wins_ties_and_unmatched_urls_use_default(table):
    rules = [
        PatternRule("block", "/aa/"),
        PatternRule("allow", "/bb/"),
        SiteRule("allow", "Whole.example", ""),
    ]
    pages = [
        (1, "h://x/aa/bb/"),
        (2, "h://x/aa/"),
        (3, "h://x/"),
        (4, "h://whole.example"),
        (5, "h://whole.examples"),
    ]
    verdicts_df = classify_urls(
        table(pages, PAGES_SCHEMA), rules, default="block"
    ).select("page_id", "verdict")
    assert_same_rows(
        verdicts_df,
        [(1, "allow"), (2, "block"), (3, "block"), (4, "allow"), (5, "block")],
    )


@settings(max_examples=300)
@given(
    st.lists(
        joined_strings("a", "b", "ab", "/", ".", "*", "^", "|", "||", "é", "A"),
        max_size=6,
    ),
    st.lists(joined_strings("a", "b", "B", "/", ".", "?", "|", "é", " "), max_size=8),
)
def test_index_matches_brute_force_rule_scan(patterns, urls):
    index = RuleIndex(
        [
            SiteRule("block", "a.b", "/a"),
            *(PatternRule("block", text) for text in patterns),
        ],
        {},
    )

    def matches_rule(rule, url: str) -> bool:
        if isinstance(rule, PatternRule):
            return matches_pattern(
                *(text.encode().lower().decode() for text in (rule.text, url))
            )
        return any(
            url.startswith(rule.text, start) for start in find_host_label_offsets(url)
        )

    expected = [
        next((i for i, rule in enumerate(index.rules) if matches_rule(rule, url)), None)
        for url in urls
    ]
    assert index.best_rules(pa.array(urls, pa.string())).to_pylist() == expected


def test_candidate_rules_are_looked_up_by_rarest_token():
    index = RuleIndex(
        [SiteRule("block", f"site{n}.example.com") for n in range(5000)],
        {"com": 90, "example": 80},
    )
    candidates = index.candidates(
        pa.array(["site7.example.com/", "other.example.com/"])
    )
    assert [
        (token, rows.tolist(), len(index.filed[token])) for token, rows in candidates
    ] == [("site7", [0], 1)]


def test_rejects_malformed_site_rule():
    with pytest.raises(ValueError, match="host and a path"):
        SiteRule("block", "example.com/de", "")


def test_handles_empty_pages_and_empty_rules(table):
    assert classify_urls(table([], PAGES_SCHEMA), RULES).collect() == []
    assert_same_rows(
        classify_urls(table([(1, "h://a/")], PAGES_SCHEMA), []),
        [(1, "a", "/", None, None, "allow")],
    )


def test_url_verdicts_on_sample_data(spark, sample_dir, sample_sql):
    def build_expected_row(page_id: int, url: str) -> tuple:
        host, slash, path = (
            url.partition("://")[2].partition("#")[0].partition("?")[0].partition("/")
        )
        host, path = host.lower(), slash + path
        matches = [
            r
            for r in queries.SITE_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        longest_match = max(matches, key=lambda rule: len(rule.text), default=None)
        return (
            page_id,
            host,
            path,
            longest_match and longest_match.text,
            longest_match and longest_match.verdict,
        )

    verdicts_df = queries.url_verdicts(spark, sample_dir)
    site_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        site_verdicts_df,
        [
            build_expected_row(*row)
            for row in sample_sql("SELECT page_id, url FROM pages")
        ],
    )

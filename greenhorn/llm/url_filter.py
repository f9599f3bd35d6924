"""Allow or block pages by URL, using rule lists of any size.

Rules are stored in an inverted index. Each is keyed by one of the tokens that every matching URL must contain: the
rarest in the corpus. A URL is only evaluated against the regexes of the rules indexed under its own tokens.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from greenhorn.llm.batches import (
    PUNCTUATION,
    TokenizedWords,
    slice_batches,
    count_pairs,
    run_starts,
    split_words,
)
from greenhorn.llm.workers import share
from greenhorn.sources.scratch import Scratch

Verdict = Literal["allow", "block"]

# A token is a run of ASCII alphanumeric or non-ASCII characters.
TOKEN = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
SEPARATOR = r"(?:^|$|[\x00-/:-@\[-`{-\x7f])"
HOST_OR_SUBDOMAIN = r"^(?:[^/?#]*\.)?"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
RULES_PER_PASS = 1_000_000
OUTCOME_COLUMNS = ["rule", "pattern", "verdict"]


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``. Only the path is case-sensitive."""

    verdict: Verdict
    host: str
    path: str = "/"

    def __post_init__(self):
        if not (
            re.fullmatch("[^/?#]+", self.host) and re.fullmatch("(/[^?#]*)?", self.path)
        ):
            raise ValueError(f"not a host and a path: {self.host!r}, {self.path!r}")

    @property
    def text(self) -> str:
        """The rule as it appears in the output."""
        return self.host.translate(ASCII_LOWER) + self.path

    def expression(self) -> str:
        """Return the regex to match against a URL without its scheme."""
        return (
            HOST_OR_SUBDOMAIN
            + _escape_regex(self.text)
            + ("" if self.path else "(?:[/?#]|$)")
        )

    def tokens(self) -> list[str]:
        """Return the tokens every matching URL contains. A token ending the path may be a prefix, so it is excluded."""
        tokens = TOKEN.findall(self.text.translate(ASCII_LOWER))
        return tokens[:-1] if TOKEN.fullmatch(self.path[-1:]) else tokens


@dataclass(frozen=True)
class PatternRule:
    """Matches URLs that contain ``text`` anywhere after the scheme, ignoring ASCII case.

    ``*`` is a wildcard, and ``^`` matches a token separator or either end of the URL. A leading ``||``
    anchors at the host or one of its labels, and a trailing ``|`` anchors at the end.
    """

    verdict: Verdict
    text: str

    def expression(self) -> str:
        """Return the regex to match against a lower-cased URL without its scheme."""
        body = self.text.translate(ASCII_LOWER).removeprefix("||").removesuffix("|")
        parts = (
            {"*": "(?s:.*)", "^": SEPARATOR}.get(char) or _escape_regex(char)
            for char in body
        )
        return (
            HOST_OR_SUBDOMAIN * self.text.startswith("||")
            + "".join(parts)
            + "$" * self.text.endswith("|")
        )

    def tokens(self) -> list[str]:
        """Return the tokens every matching URL contains: those not adjacent to a wildcard or an unanchored end."""
        padded = f"*{self.text.translate(ASCII_LOWER)}*"
        matches = TOKEN.finditer(padded)
        return [
            token[0]
            for token in matches
            if "*" not in (padded[token.start() - 1], padded[token.end()])
        ]


# URLs that rarely contain useful training text: gambling, adult and drug spam, advertising, account and
# shopping pages, and downloads.
BLOCKED_PATTERNS = (
    "^casino^ ^poker^ ^betting^ ^slots^ ^porn^ ^xxx^ ^escort^ ^viagra^ ^cheap^pills^ "
    "||ads. ||adserver. ||tracker. /adclick^ /redirect?*^url= "
    "/login^ /signin^ /wp-admin/ /wp-login.php^ /cart^ /checkout^ ^sessionid= "
    ".exe| .apk| .zip| .torrent|"
).split()
DEFAULT_PATTERNS = tuple(PatternRule("block", text) for text in BLOCKED_PATTERNS)


class RuleIndex:
    """Rules in precedence order, indexed by their rarest token. Rules with no tokens are checked against every URL."""

    def __init__(
        self, rules: Sequence[SiteRule | PatternRule], url_counts: Mapping[str, int]
    ):
        self.rules = sorted(rules, key=_precedence_key)
        rule_counts = Counter(token for rule in rules for token in set(rule.tokens()))
        self.filed: dict[str | None, list[int]] = defaultdict(list)
        for position, rule in enumerate(self.rules):
            frequencies = (
                (url_counts.get(token, 0), rule_counts[token], token)
                for token in rule.tokens()
            )
            self.filed[min(frequencies, default=[None])[-1]].append(position)

    def best_rules(self, urls: pa.Array) -> pa.Array:
        """Return the position of the highest-precedence matching rule for each URL, or null if none matches."""
        best_positions = np.full(len(urls), len(self.rules))
        for token, rows in self.candidates(urls):
            candidate_urls = urls.take(rows)
            lowercase_urls = pc.ascii_lower(candidate_urls)
            for position in self.filed[token]:
                rule = self.rules[position]
                is_match = pc.match_substring_regex(
                    candidate_urls if isinstance(rule, SiteRule) else lowercase_urls,
                    rule.expression(),
                )
                np.minimum.at(
                    best_positions,
                    rows[is_match.to_numpy(zero_copy_only=False)],
                    position,
                )
        return pa.array(best_positions, mask=best_positions == len(self.rules))

    def candidates(self, urls: pa.Array) -> Iterator[tuple[str | None, np.ndarray]]:
        """Yield each indexed token with the row indices of the URLs that contain it."""
        if None in self.filed:
            yield None, np.arange(len(urls))
        words = _tokenize_urls(urls)
        vocabulary = words.distinct.to_numpy(zero_copy_only=False)
        is_indexed = np.fromiter(
            map(self.filed.__contains__, vocabulary), bool, len(vocabulary)
        )[words.codes]
        codes, rows, _ = count_pairs(words.codes[is_indexed], words.rows[is_indexed])
        starts = run_starts(codes)
        yield from zip(vocabulary[codes[starts]], np.split(rows, starts[1:]))


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[SiteRule | PatternRule] = DEFAULT_PATTERNS,
    *,
    default: Verdict = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, site ``rule`` or ``pattern``, and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII lower-cased; the path runs from there
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Site rules take precedence over patterns;
    within each type the longest rule wins, and allow rules win ties. If no rule matches, ``default`` applies.
    Each input row yields one output row, including duplicates and null ids, and empty input returns no rows. Runtime
    is linear in URL length.

    At most ``rules_per_pass`` rules are broadcast at once. The rest are applied in later passes, in precedence order.
    """

    def extract_url_part(group: int):
        return coalesce(
            regexp_extract("url", "(?s)://([^/?#]*)([^?#]*)(.*)", group), lit("")
        )

    host = translate(
        extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    urls_df = pages_df.select(
        col("page_id").cast("long"), host, extract_url_part(2), extract_url_part(3)
    ).toDF("page_id", "host", "path", "rest")
    urls_df = urls_df.select(
        "page_id", "host", "path", concat("host", "path", "rest").alias("address")
    )
    classified_df = urls_df.withColumns(
        dict.fromkeys(OUTCOME_COLUMNS, lit(None).cast("string"))
    )
    for pass_index, rule_batch in enumerate(
        batched(sorted(rules, key=_precedence_key), rules_per_pass)
    ):
        classified_df = _apply_rules(
            rule_batch,
            (
                Scratch(pages_df.sparkSession).keep(classified_df, "judged_urls")
                if pass_index
                else classified_df
            ),
        )
    return classified_df.drop("address").fillna({"verdict": default})


def _precedence_key(rule: SiteRule | PatternRule) -> tuple:
    return isinstance(rule, PatternRule), -len(rule.text), rule.verdict, rule.text


def _apply_rules(
    rules: Sequence[SiteRule | PatternRule], urls_df: DataFrame
) -> DataFrame:
    """Populate ``OUTCOME_COLUMNS`` for URLs that have no verdict yet and match one of ``rules``."""
    url_counts = _count_addresses_by_token(
        urls_df, {token for rule in rules for token in rule.tokens()}
    )
    broadcast_index = share(urls_df.sparkSession, RuleIndex(rules, url_counts))

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast_index.value
        outcomes = [
            pa.array(
                [
                    rule.text if isinstance(rule, rule_type) else None
                    for rule in index.rules
                ],
                pa.string(),
            )
            for rule_type in (SiteRule, PatternRule)
        ]
        outcomes.append(pa.array([rule.verdict for rule in index.rules], pa.string()))
        for batch in slice_batches(batches, "address"):
            best_positions, is_unclassified = (
                index.best_rules(batch["address"]),
                batch["verdict"].is_null(),
            )
            updated_columns = [
                pc.if_else(is_unclassified, values.take(best_positions), batch[name])
                for name, values in zip(OUTCOME_COLUMNS, outcomes)
            ]
            yield pa.record_batch(
                [*batch.drop_columns(OUTCOME_COLUMNS).columns, *updated_columns],
                batch.schema.names,
            )

    return urls_df.mapInArrow(classify_batches, urls_df.schema)


def _count_addresses_by_token(urls_df: DataFrame, tokens: set[str]) -> dict[str, int]:
    """Count the URLs that contain each of ``tokens``."""
    broadcast_tokens = share(urls_df.sparkSession, tokens)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        url_counts = Counter()
        for batch in slice_batches(batches, "address"):
            words = _tokenize_urls(batch["address"])
            counts = np.bincount(count_pairs(words.codes, words.rows)[0]).tolist()
            token_counts = zip(words.distinct.to_numpy(zero_copy_only=False), counts)
            url_counts.update(
                {
                    token: count
                    for token, count in token_counts
                    if token in broadcast_tokens.value
                }
            )
        if url_counts:
            yield pa.record_batch(
                {"token": list(url_counts), "addresses": list(url_counts.values())}
            )

    partial_counts_df = urls_df.select("address").mapInArrow(
        count_tokens, "token string, addresses long"
    )
    return dict(partial_counts_df.groupBy("token").sum("addresses").collect())


def _tokenize_urls(urls: pa.Array) -> TokenizedWords:
    return split_words(urls, PUNCTUATION)


def _escape_regex(text: str) -> str:
    return "".join(
        char if TOKEN.match(char) else rf"\x{ord(char):02x}" for char in text
    )

"""Document quality scoring with weak supervision, using only native Spark expressions.

Each rule votes that a document is good or bad, or abstains. Expectation-maximisation (EM) estimates each rule's
accuracy from the agreement between rules, without any labels. Documents are then scored by their posterior probability
of being good, so that a single unreliable rule cannot reject one.
"""

from __future__ import annotations

import logging
import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_prepend,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from greenhorn.functions.arrays import with_pushdown_barrier, evaluate_once
from greenhorn.llm.documents import repartition_if_small, select_texts
from greenhorn.llm.expressions import double_array, sigmoid, total
from greenhorn.sources.scratch import Scratch

log = logging.getLogger(__name__)

GOOD, ABSTAIN, BAD = 1, 0, -1
# Java regular expressions treat only ASCII whitespace as whitespace.
WORD, SYMBOL = r"\S+", "[#*$%&|<>]"
# Matches the bulk of a typical text. Stripping it first leaves a much shorter string to count characters in.
PLAIN_TEXT_PATTERN = f"[{string.ascii_lowercase} ]+"
# Disqualifies a word from being plain: a markup or code character, or two consecutive characters from "!" and "?".
SYMBOL_PATTERN = r"[#*$%&|<>=@^~_{}\\!?](?:(?<![!?])|[!?])"
# The sliding window size in words (a power of two), and the number of low bits that store a window's start index.
REPEAT_WINDOW, START_BITS = 8, 31
# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by at are this "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les de du et un une en que qui dans pour est sur au par pas "
    "el los las del y se por con no una su para al es lo"
).split()

# Each accuracy estimate is smoothed towards the prior, which is weighted as PRIOR_VOTES pseudo-counts.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 5.0
PRIOR_GOOD_SHARE = 0.5
TOLERANCE, MAX_STEPS = 1e-3, 100


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates on the columns of :func:`compute_text_metrics`. The rule abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        """Return ``BAD`` if ``bad_if`` holds, else ``GOOD`` if ``good_if`` holds, else ``ABSTAIN``."""
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


# The absence of one defect does not make a text good, so only rules that detect prose can vote GOOD.
RULES = (
    QualityRule(
        "letters",
        "n_letters < 0.8 * word_chars",
        good_if="n_letters > 0.9 * word_chars",
    ),
    QualityRule(
        "plain_words",
        "n_plain_words < 0.7 * n_words",
        good_if="n_plain_words > 0.9 * n_words",
    ),
    QualityRule(
        "stop_words", "n_stop_words < 2 AND n_words >= 20", good_if="n_stop_words >= 4"
    ),
    QualityRule("symbols", "n_symbols > 0.1 * n_words"),
    QualityRule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 10 * n_words"),
    QualityRule("capitals", "n_capitals > 0.4 * n_letters"),
    QualityRule("exclamations", "n_exclamations > 0.1 * n_words"),
    QualityRule("vocabulary", "n_distinct_words < 2 * sqrt(n_words)"),
    QualityRule("repeated_passages", "n_repeat_words > 0.3 * n_words"),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
)


@dataclass(frozen=True)
class RuleAccuracies:
    """The fraction of good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good given its ``votes`` array. Abstentions have no effect."""
        weights = double_array(map(_log_odds, self.accuracies))
        evidence = zip_with(votes, weights, lambda vote, weight: vote * weight)
        return sigmoid(total(evidence) + _log_odds(self.good_share))

    def distance(self, other: RuleAccuracies) -> float:
        """Return the maximum absolute difference between the parameters of two estimates."""
        params, other_params = (
            (estimate.good_share, *estimate.accuracies) for estimate in (self, other)
        )
        return max(abs(a - b) for a, b in zip(params, other_params))


def score_quality(
    docs: DataFrame,
    scratch: Scratch,
    *,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return the columns of :func:`compute_text_metrics` plus ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    A document fails the base filter if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    its words are in repeated passages. Otherwise it is kept if ``p_good`` is at least ``min_probability``. Accuracies
    are estimated from all documents. Each input row yields one output row, including duplicates and rows with a null
    ``doc_id``. A null or empty text has no words, and an empty table yields no rows. Metrics are computed within each
    row, so a very long text needs a small multiple of its size in memory.
    """
    metrics_df = scratch.keep(
        compute_text_metrics(repartition_if_small(select_texts(docs))), "text_measures"
    )
    votes_df = metrics_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    accuracies = estimate_accuracies(votes_df, len(rules))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    scored_df = votes_df.withColumns(
        {"p_good": accuracies.posterior(col("votes")), "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= min_probability)
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and count metrics for each full ``text``, computed within its row.

    Words are delimited by ASCII whitespace. Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an
    earlier one. ``n_repeat_words`` counts words covered by an eight-word window that occurs more than once in the text.
    """
    text, words, lines, special_chars = map(col, ("text", "words", "lines", "marks"))
    parsed_df = select_texts(docs).withColumn(
        "words", with_pushdown_barrier(regexp_extract_all(text, lit(WORD), 0))
    )
    parsed_df = parsed_df.withColumns(
        {
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
            "distinct_words": array_distinct(words),
            "word_chars": F.length(concat_ws("", words)),
            "marks": regexp_replace(text, PLAIN_TEXT_PATTERN, ""),
            "window_hashes": _window_hashes(words),
        }
    )

    def count_special_chars(pattern: str) -> Column:
        return regexp_count(special_chars, lit(pattern))

    n_symbol_words = when(
        special_chars.rlike(SYMBOL_PATTERN),
        regexp_count(text, lit(rf"{SYMBOL_PATTERN}\S*+")),
    ).otherwise(0)
    counts = {
        "n_words": size(words),
        "word_chars": col("word_chars"),
        "n_symbols": count_special_chars(SYMBOL),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, col("window_hashes")),
        "n_letters": col("word_chars") - count_special_chars(r"[^\s\p{L}\p{M}]"),
        "n_capitals": count_special_chars(r"\p{Lu}"),
        "n_exclamations": count_special_chars("!"),
        "n_plain_words": size(words) - n_symbol_words,
        "n_distinct_words": size("distinct_words"),
        "n_stop_words": size(
            array_intersect("distinct_words", split(lit(" ".join(STOP_WORDS)), " "))
        ),
    }
    return parsed_df.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window in order. Each word is hashed once, then hashes are combined to double the n-gram length."""

    def double_ngrams(ngram_hashes: Column, length: int) -> Column:
        prefixes = F.slice(
            ngram_hashes, 1, greatest(size(ngram_hashes) - length, lit(0))
        )
        return transform(
            prefixes,
            lambda prefix, i: shiftleft(prefix, length).bitwiseXOR(
                get(ngram_hashes, i + length)
            ),
        )

    hashes, length = transform(words, lambda word: xxhash64(word)), 1
    while length < REPEAT_WINDOW:
        hashes, length = (
            evaluate_once(
                hashes, lambda ngram_hashes: double_ngrams(ngram_hashes, length)
            ),
            2 * length,
        )
    return hashes


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count words in repeated windows. Only windows with matching hashes are compared as strings; most texts have none."""

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def filter_sorted(sorted_values: Column) -> Column:
            def is_duplicate(value: Column, i: Column) -> Column:
                return key(value).isin(
                    key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
                )

            return F.filter(sorted_values, is_duplicate)

        return evaluate_once(sort_array(values), filter_sorted)

    def materialise_window(indexed_hash: Column) -> Column:
        start = indexed_hash.bitwiseAND((1 << START_BITS) - 1).cast("int")
        window = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + gap)

    indexed_hashes = transform(
        hashes, lambda value, start: shiftleft(value, START_BITS).bitwiseOR(start)
    )
    candidates = find_duplicates(
        indexed_hashes, lambda value: shiftright(value, START_BITS)
    )
    duplicates = find_duplicates(
        transform(candidates, materialise_window), lambda candidate: candidate["window"]
    )
    all_distinct = size(array_distinct(hashes)) == size(hashes)
    return when(all_distinct, 0).otherwise(
        evaluate_once(sort_array(duplicates["start"]), count_covered_words)
    )


def estimate_accuracies(votes_df: DataFrame, rule_count: int) -> RuleAccuracies:
    """Estimate the rules' accuracies from the ``votes`` array column by expectation-maximisation.

    Documents are first aggregated into counts per vote pattern. The EM steps read only that table, which has at most
    ``3 ** rule_count`` rows regardless of the corpus size.
    """
    estimate = RuleAccuracies(PRIOR_GOOD_SHARE, (PRIOR_ACCURACY,) * rule_count)
    with Scratch(votes_df.sparkSession) as work_dir:
        patterns_df = work_dir.keep(
            votes_df.groupBy("votes").count().coalesce(1), "vote_patterns"
        ).coalesce(1)
        for _ in range(MAX_STEPS):
            previous, estimate = estimate, _em_step(estimate, patterns_df)
            if estimate.distance(previous) < TOLERANCE:
                return estimate
    log.warning(
        "the accuracies of the quality rules had not settled after %d steps", MAX_STEPS
    )
    return estimate


def _em_step(estimate: RuleAccuracies, patterns_df: DataFrame) -> RuleAccuracies:
    """Run one EM step: compute each pattern's posterior, then each rule's expected fraction of correct votes.

    The fraction of good documents is estimated as the accuracy of an extra rule that always votes ``GOOD``.
    """
    votes = posexplode(array_prepend("votes", GOOD)).alias("rule", "vote")
    exploded_df = patterns_df.withColumn(
        "p_good", estimate.posterior(col("votes"))
    ).select("count", "p_good", votes)
    p_correct = when(col("vote") == GOOD, col("p_good")).otherwise(1 - col("p_good"))
    totals_df = (
        exploded_df.filter(col("vote") != ABSTAIN)
        .groupBy("rule")
        .agg(F.sum(col("count") * p_correct), F.sum("count"))
    )
    accuracies = [PRIOR_GOOD_SHARE, *[PRIOR_ACCURACY] * len(estimate.accuracies)]
    for rule, expected_correct, num_votes in totals_df.collect():
        accuracies[rule] = (expected_correct + PRIOR_VOTES * accuracies[rule]) / (
            num_votes + PRIOR_VOTES
        )
    return RuleAccuracies(accuracies[0], tuple(accuracies[1:]))


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))

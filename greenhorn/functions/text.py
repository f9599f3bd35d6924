"""Row-level expressions that extract plain text, words and word statistics from an answer's HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
)

from greenhorn.functions.arrays import evaluate_once, map_value_counts

# Cleaning replaces these with spaces: line breaks; non-prose elements, matched by tag name prefix
# (kbd, code, sub, sup, pre, a, blockquote); any other markup; and punctuation.
LINE_BREAKS = ("\n", "<br>", "<hr>")
NON_PROSE_NAMES = "kb|co|su|pr|a|bl"
MARKUP = "<[^><]+>"
PUNCTUATION = ",.!?:;\"'()&"

ANY_TAG = "<[^>]*+>"
UP_TO_OPENING_TAG = f"(?:[^<]++|<(?!{NON_PROSE_NAMES}))*+"
UP_TO_CLOSING_TAG = f"(?:[^<]++|<(?!/(?:{NON_PROSE_NAMES})))*+"
# Matches the text since the last match (group 1), then an opening non-prose tag through the next closing
# one, whose name may differ. If the first opening tag is never closed, no later one is either, so the anchor
# and possessive quantifiers fail without backtracking. This keeps matching linear with many unclosed tags.
NON_PROSE_ELEMENT = rf"\G({UP_TO_OPENING_TAG}){ANY_TAG}{UP_TO_CLOSING_TAG}{ANY_TAG}"
SEPARATOR = f"[ {PUNCTUATION}]"
WORD = f"{SEPARATOR}([a-z]++)(?={SEPARATOR})"


def _strip_markup(html: Column) -> Column:
    text = lower(html)
    for line_break in LINE_BREAKS:
        text = replace(text, lit(line_break), lit(" "))
    return regexp_replace(regexp_replace(text, NON_PROSE_ELEMENT, "$1 "), MARKUP, " ")


def plain_text(html: Column) -> Column:
    """Return lowercase text with code, links, quotations, markup and punctuation removed and spaces collapsed."""
    return regexp_replace(_strip_markup(html), f"{SEPARATOR}+", " ")


def words(html: Column) -> Column:
    """Return the space-separated tokens of :func:`plain_text` that contain only the letters a-z."""
    padded = concat(lit(" "), _strip_markup(html), lit(" "))
    return regexp_extract_all(padded, lit(WORD), 1)


def word_counts(html: Column) -> Column:
    """Return an array of ``(word, cnt, freq)``: each distinct word with its count and relative frequency."""

    def count_words(tokens: Column) -> Column:
        def build_entry(word: Column, count: Column) -> Column:
            return struct(
                word.alias("word"),
                count.alias("cnt"),
                (count / size(tokens)).alias("freq"),
            )

        return map_value_counts(tokens, build_entry)

    return evaluate_once(words(html), count_words)


def word_statistics(html: Column) -> Column:
    """Return a struct of ``entropy`` (word entropy in bits), ``word_cnt`` and ``body_len`` (distinct word count)."""

    def compute_stats(tokens: Column) -> Column:
        total = size(tokens)

        def build_struct(entropy_terms: Column) -> Column:
            return struct(
                aggregate(entropy_terms, lit(0.0), lambda acc, term: acc + term).alias(
                    "entropy"
                ),
                total.cast("long").alias("word_cnt"),
                size(entropy_terms).cast("long").alias("body_len"),
            )

        return evaluate_once(
            map_value_counts(tokens, lambda _, n: n / total * log2(total / n)),
            build_struct,
        )

    return evaluate_once(words(html), compute_stats)

"""Expressions that parse a question's tag string and build literals from the small set of top tags."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    col,
    lit,
    map_from_arrays,
    sort_array,
    split,
)


def split_tags(tags_col: str) -> Column:
    """Split a pipe-delimited string into distinct, non-empty tags, preserving case and whitespace."""
    return array_distinct(array_remove(split(tags_col, r"\|"), ""))


def tag_array(tag_names: Iterable[str]) -> Column:
    """Return an array literal of tag names, typed as ``array<string>`` even when empty."""
    return lit(list(tag_names)).cast("array<string>")


def intersect_tags(tags_col: str, tag_names: Iterable[str]) -> Column:
    """Return the question's tags that are in ``tag_names``, deduplicated and sorted by code point."""
    return sort_array(
        array_intersect(tag_array(filter(None, tag_names)), split(tags_col, r"\|"))
    )


def lookup_by_tag(values_by_tag: Mapping[str, int]) -> Column:
    """Look up the row's ``tag`` in ``values_by_tag``, returning null if it is missing."""
    values = lit(list(values_by_tag.values())).cast("array<int>")
    return map_from_arrays(tag_array(values_by_tag), values)[col("tag")]

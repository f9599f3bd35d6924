"""Id range predicates for data skipping when looking up a small batch in a large table."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log2, signum

MAX_RANGES = 64
# Log-scale bucketing needs no prior scan of the ids. The full 64-bit range fits in under 33,000 buckets.
BUCKETS_PER_DOUBLING = 256


class IdRanges:
    """At most ``MAX_RANGES`` ranges that cover the integer ids in a column, computed in a single pass.

    Ids roughly increase over time, and a batch mostly references recent posts. The range filter is pushed down to
    the Parquet scan, which skips non-matching files, row groups and pages. A join then selects the exact rows.
    """

    def __init__(self, rows: DataFrame, column: str):
        id_col = col(column)
        bucket = floor(
            signum(id_col)
            * log2(F.abs(id_col.cast("double")) + 1)
            * BUCKETS_PER_DOUBLING
        )
        bucket_bounds = (
            rows.filter(id_col.isNotNull())
            .groupBy(bucket)
            .agg(F.min(id_col), F.max(id_col))
        )
        self._ranges = _split_at_widest_gaps(
            sorted((low, high) for _, low, high in bucket_bounds.collect())
        )

    def cover(self, column: str) -> Column:
        """Return a predicate that is true when ``column`` falls within any of the ranges."""
        return expr(
            " OR ".join(
                f"{column} >= {low} AND {column} <= {high}"
                for low, high in self._ranges
            )
            or "false"
        )


def _split_at_widest_gaps(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ``ranges`` into at most ``MAX_RANGES``, keeping the widest gaps to exclude the most ids."""
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted({0, *gap_indices[: MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]

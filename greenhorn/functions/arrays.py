"""Row-level array helpers that avoid repeated evaluation and shuffles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, which would evaluate it again."""
    return explode(array(value))


def map_value_counts(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``func(value, count)`` per distinct value, in ascending order. Values must not be null."""

    def map_runs(sorted_values: Column) -> Column:
        def is_run_end(position: Column) -> Column:
            return ~get(sorted_values, position - 1).eqNullSafe(
                get(sorted_values, position)
            )

        def map_run(run_ends: Column, end: Column, run_index: Column) -> Column:
            count = end - coalesce(get(run_ends, run_index - 1), lit(0))
            return func(get(sorted_values, end - 1), count.cast("long"))

        return evaluate_once(
            F.filter(sequence(lit(1), size(sorted_values)), is_run_end),
            lambda run_ends: transform(
                run_ends, lambda end, run_index: map_run(run_ends, end, run_index)
            ),
        )

    return evaluate_once(sort_array(values), map_runs)

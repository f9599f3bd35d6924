"""Helpers for comparing tables regardless of row order and for inspecting query plans."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout

import pyarrow as pa
from pyspark.sql import DataFrame


def _get_type_name(field: pa.Field) -> str:
    return (
        f"list<{field.type.value_type}>"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _sort_rows(rows: list[dict]) -> list[dict]:
    return sorted(
        rows,
        key=lambda row: repr(
            [v for v in row.values() if not isinstance(v, float | None)]
        ),
    )


def _values_match(actual, expected, absolute: float, relative: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=absolute, rel_tol=relative)
    return actual == expected


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    absolute: float = 1e-9,
    relative: float = 1e-9,
) -> None:
    """Assert that column names, types and rows are equal. Rows are aligned by their non-float values."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, _get_type_name(f)) for f in actual.schema] == [
        (f.name, _get_type_name(f)) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for row, expected_row in zip(
        _sort_rows(actual.to_pylist()), _sort_rows(expected.to_pylist())
    ):
        assert all(
            _values_match(row[name], expected_row[name], absolute, relative)
            for name in row
        ), f"{row} != {expected_row}"


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order."""
    return [tuple(row) for row in df.orderBy(df.columns).collect()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()

"""Shared table and tokenizer fixtures for the text operator tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from greenhorn.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from greenhorn.llm.tokenizer import TextTokenizer, resolve_vocabulary_path

# Column names the operators use internally. They are added to every test table to expose name collisions.
CLASHING_COLUMNS = (
    "count size salt kept keep_id wanted_id score label toxic votes words n_words ids start host path key row copy "
    "fingerprint component payload n_tokens"
).split()


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """A factory for DataFrames with ``CLASHING_COLUMNS`` added. Defaults to the document schema."""

    def create_df(
        rows: Iterable[tuple], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        extra_columns = {
            name: lit("in the way")
            for name in CLASHING_COLUMNS
            if f"{name} " not in schema
        }
        return (
            spark.createDataFrame(list(rows), schema)
            .coalesce(3)
            .withColumns(extra_columns)
        )

    return create_df


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_sql(sample_dir) -> Callable[[str], list[tuple]]:
    """Run a DuckDB statement against the sample's text tables."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "conversations", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="session")
def byte_tokenizer() -> TextTokenizer:
    return TextTokenizer.load(resolve_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_tokenizer() -> TextTokenizer:
    return TextTokenizer.load(resolve_vocabulary_path(WORD_VOCABULARY))

"""Join helpers: salted joins for skewed keys, and broadcast hints based on actual row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 50_000
ROWS_PER_SALT = 256
MAX_SALTS = 1 << 16


def broadcast_if_few(rows: DataFrame, most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``rows`` has no more than ``most`` rows; otherwise leave it to be shuffled.

    This triggers a count and ignores row width, so ``rows`` should be materialized and narrow.
    """
    return broadcast(rows) if rows.count() <= most else rows


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a null-safe semi or anti join on ``doc_id``. ``ids`` should be materialized."""
    filter_ids = broadcast_if_few(ids.select(col("doc_id").alias("wanted_id")))
    return docs.join(
        filter_ids, docs["doc_id"].eqNullSafe(filter_ids["wanted_id"]), how
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` with ``lookup``, salting hot keys to mitigate skew.

    ``lookup`` must have one row per key, with that key's row count in the ``size`` column. Rows with a hot key are
    salted by a hash of the ``spread_by`` column, and the lookup row is replicated once per salt. Only the
    ``MAX_HOT_KEYS`` largest keys are salted, which bounds the broadcast size. Any other key accounts for at most
    ``1 / MAX_HOT_KEYS`` of all rows.
    """
    num_salts = greatest(
        lit(1), least(ceil(col(size) / ROWS_PER_SALT), lit(MAX_SALTS))
    ).cast("int")
    hot_keys = (
        lookup.filter(col(size) > ROWS_PER_SALT)
        .orderBy(desc(size), *keys)
        .limit(MAX_HOT_KEYS)
    )
    salt = coalesce(pmod(xxhash64(spread_by), col("salts")).cast("int"), lit(0))
    salted = rows.join(
        broadcast(hot_keys.select(*keys, num_salts.alias("salts"))), list(keys), "left"
    )
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.withColumn("salt", salt)
        .join(replicated_lookup, [*keys, "salt"], how)
        .drop("salt", "salts")
    )

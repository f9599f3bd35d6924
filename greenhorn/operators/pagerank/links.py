"""All weekly graphs as a single link table, where each link is valid from week ``since`` through ``until``.

A contest with n entries implies up to n(n-1)/2 edges, which are materialized only for small contests. Large contests
are routed through *relays*: auxiliary nodes with no PageRank of their own that forward their input to every entry in a
range of contest ranks. The ranges follow a Fenwick tree, so each entry needs only about log2(n) links.

A link endpoint is either a user ID with relay ``USER_RELAY_ID``, or a question ID with the last rank of a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    length,
    lit,
    sequence,
    struct,
)

from greenhorn.functions.numeric import sum_where
from greenhorn.operators.contests import filter_complete_weeks, per_tag
from greenhorn.settings import Settings
from greenhorn.sources.schemas import Table

# ``reach`` is the number of entries the target represents.
LINKS = Table(
    "graph",
    "tag string, since bigint, until bigint, src bigint, src_relay bigint, tar bigint, tar_relay bigint, "
    "reach bigint, weight bigint",
)
OUT_WEIGHTS = Table(
    "out_weights",
    "tag string, since bigint, until bigint, node bigint, relay bigint, out_weight bigint, links bigint",
)

USER_RELAY_ID = 0
# Sentinel ``until`` value for links that never expire.
OPEN_END_WEEK = 2**31


def build_contest_links(ranked_entries: DataFrame, settings: Settings) -> DataFrame:
    """Build links for all contests, each valid from its question's week onward. Scans the entries multiple times."""
    return build_point_in_time_links(
        filter_complete_weeks(ranked_entries, settings).withColumn(
            "until", lit(OPEN_END_WEEK)
        ),
        settings,
    )


def build_point_in_time_links(
    ranked_entries: DataFrame, settings: Settings
) -> DataFrame:
    """Build links for rankings that are valid only from ``week`` through ``until``."""
    decided_entries = ranked_entries.filter(col("last_rank") > 1)
    is_large_contest = col("entries") > settings.pagerank.crowd_entries
    all_links = _build_direct_links(
        decided_entries.filter(~is_large_contest)
    ).unionByName(_build_relay_links(decided_entries.filter(is_large_contest)))
    return _sum_link_weights(per_tag(all_links).withColumn("weight", lit(1)))


def edges_to_links(edges: DataFrame) -> DataFrame:
    """Convert ``(tag, week, src, tar, weight)`` edges to links, each valid from its week onward."""
    endpoints = _alias_endpoints(
        col("src"), lit(USER_RELAY_ID), col("tar"), lit(USER_RELAY_ID), lit(1)
    )
    return _sum_link_weights(
        edges.select(
            "tag", "week", lit(OPEN_END_WEEK).alias("until"), *endpoints, "weight"
        )
    )


def out_weights(links: DataFrame) -> DataFrame:
    """Aggregate the outgoing weight and outgoing ``links`` count per endpoint and validity interval.

    Every user with a row is a node. The result is additive, so rows for new links can simply be appended.
    """
    unpivot_expr = "stack(2, src, src_relay, weight * reach, 1, tar, tar_relay, 0L, 0) AS (node, relay, out_weight, links)"
    *key_cols, weight_col, count_col = OUT_WEIGHTS.columns
    endpoints = links.selectExpr("tag", "since", "until", unpivot_expr)
    return endpoints.groupBy(key_cols).agg(
        F.sum(weight_col).alias(weight_col), F.sum(count_col).alias(count_col)
    )


def compute_weekly_link_deltas(weights: DataFrame) -> DataFrame:
    """Compute the net change in ``links`` and ``relayed`` links per tag and ``week`` from :func:`out_weights`.

    ``begun`` is the number of links that become valid in that week.
    """
    events = weights.selectExpr(
        "tag", "relay", "stack(2, since, links, until + 1, -links) AS (week, change)"
    )
    relayed = sum_where(col("relay") != USER_RELAY_ID, "change").alias("relayed")
    begun = sum_where(col("change") > 0, "change").alias("begun")
    return events.groupBy("tag", "week").agg(
        F.sum("change").alias("links"), relayed, begun
    )


def _build_direct_links(entries: DataFrame) -> DataFrame:
    """Link each entry to every better-ranked entry in its contest."""
    contests = entries.groupBy("question_id", "tags", "week", "until").agg(
        collect_list(struct("rank", "user_id")).alias("field")
    )
    pairs = contests.withColumn("loser", explode("field")).withColumn(
        "winner", explode("field")
    )
    endpoints = _alias_endpoints(
        col("loser.user_id"),
        lit(USER_RELAY_ID),
        col("winner.user_id"),
        lit(USER_RELAY_ID),
        lit(1),
    )
    return pairs.filter(col("winner.rank") < col("loser.rank")).select(
        "tags", "week", "until", *endpoints
    )


def _build_relay_links(entries: DataFrame) -> DataFrame:
    """Link each entry to the relays covering all better ranks, and from the relays covering its own rank.

    In the binary form of ``rank - 1``, each 1 bit is a range of better ranks and each 0 bit a range containing the entry.
    """
    contest_key = ["question_id", "week"]
    bits = entries.withColumn(
        "bit", explode(sequence(lit(0), length(F.bin(col("last_rank") - 1)) - 1))
    )
    ranges = bits.selectExpr(
        "*",
        "getbit(rank - 1, bit) = 1 AS is_above",
        "((rank - 1 >> bit) | 1) << bit AS relay",
    )
    enclosing_ranges = ranges.filter(
        ~col("is_above") & (col("relay") < col("last_rank"))
    )
    better_ranges = ranges.filter("is_above").join(
        enclosing_ranges.groupBy(*contest_key, "relay").count(), [*contest_key, "relay"]
    )

    user = (col("user_id"), lit(USER_RELAY_ID))
    relay = (col("question_id"), col("relay"))
    user_to_relay = better_ranges.select(
        "tags", "week", "until", *_alias_endpoints(*user, *relay, col("count"))
    )
    return user_to_relay.union(
        enclosing_ranges.select(
            "tags", "week", "until", *_alias_endpoints(*relay, *user, lit(1))
        )
    )


def _alias_endpoints(*values: Column) -> list[Column]:
    names = ["src", "src_relay", "tar", "tar_relay", "reach"]
    return [
        value.cast("long").alias(name)
        for name, value in zip(names, values, strict=True)
    ]


def _sum_link_weights(links: DataFrame) -> DataFrame:
    with_validity = links.withColumns(
        {"since": col("week").cast("long"), "until": col("until").cast("long")}
    )
    return with_validity.groupBy(LINKS.columns[:-1]).agg(
        F.sum("weight").alias("weight")
    )

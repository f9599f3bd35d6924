"""The directed contest graph, represented as a table of weighted loser-to-winner edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lead,
    lit,
    row_number,
    struct,
)

from greenhorn.functions.dates import complete_weeks
from greenhorn.functions.numeric import sum_where
from greenhorn.settings import Settings

EDGE_KEY = ["tag", "src", "tar"]


def contest_edges(weekly_defeats: DataFrame) -> DataFrame:
    """Return ``(tag, week, src, tar, weight)``, counting how often ``tar`` outranked ``src`` in each week.

    Ties produce no edge. A user with two differently ranked entries gets a self-loop.
    """
    return weekly_defeats.groupBy("tag", "week", "src", "tar").agg(
        F.sum("weight").alias("weight")
    )


def build_cumulative_graph(edges: DataFrame, settings: Settings) -> DataFrame:
    """Compute each edge's cumulative ``weight``, valid from ``from_week`` through ``to_week``."""
    edge_window = Window.partitionBy(EDGE_KEY).orderBy("week")
    return edges.select(
        *EDGE_KEY,
        col("week").alias("from_week"),
        coalesce(lead("week").over(edge_window) - 1, lit(settings.last_week)).alias(
            "to_week"
        ),
        F.sum("weight").over(edge_window).alias("weight"),
    )


def aggregate_edges(edges: DataFrame) -> DataFrame:
    """Return one row per edge, with its total ``weight``, ``first_week`` and ``last_week``."""
    return edges.groupBy(EDGE_KEY).agg(
        F.sum("weight").alias("weight"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint ``user_id``, with ``outgoing`` true for the source."""
    endpoints = [
        struct(col(column).alias("user_id"), lit(column == "src").alias("outgoing"))
        for column in ("src", "tar")
    ]
    return edges.select("*", inline(array(*endpoints)))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Return the users in each tag's graph, with their first week and weighted and unweighted in- and out-degrees."""
    is_outgoing = col("outgoing")
    return (
        _explode_endpoints(aggregate_edges(edges))
        .groupBy("tag", "user_id")
        .agg(
            F.min("first_week").alias("first_week"),
            sum_where(~is_outgoing, "weight").alias("in_weight"),
            sum_where(is_outgoing, "weight").alias("out_weight"),
            count_if(~is_outgoing).alias("in_degree"),
            count_if(is_outgoing).alias("out_degree"),
        )
    )


def graph_growth(edges: DataFrame, settings: Settings) -> DataFrame:
    """Compute the size of each tag's cumulative graph at the end of every complete week.

    Sums weekly deltas instead of building a graph per week. Each edge and node is counted in the week it
    first appears, and a node is subtracted from the sink count in the week of its first outgoing edge.
    """
    week = col("week")
    is_outgoing = col("outgoing")
    is_new_edge = is_outgoing & col("is_first")
    per_node_week = (
        _explode_endpoints(
            edges.withColumn(
                "is_first", week == F.min(week).over(Window.partitionBy(EDGE_KEY))
            )
        )
        .groupBy("tag", "user_id", "week")
        .agg(
            count_if(is_new_edge).alias("edges"),
            count_if(is_new_edge & (col("src") == col("tar"))).alias("self_loops"),
            sum_where(is_outgoing, "weight").alias("total_weight"),
        )
    )
    node_window = Window.partitionBy("tag", "user_id").orderBy("week")
    is_new_node = (row_number().over(node_window) == 1).cast("long")
    is_first_loss = (
        (col("edges") > 0) & (F.sum("edges").over(node_window) == col("edges"))
    ).cast("long")
    metrics = ["nodes", "edges", "self_loops", "total_weight", "sinks"]
    deltas = (
        per_node_week.withColumns(
            {"nodes": is_new_node, "sinks": is_new_node - is_first_loss}
        )
        .groupBy("tag", week.alias("changed"))
        .agg(*[F.sum(metric).alias(metric) for metric in metrics])
    )
    return (
        deltas.withColumn("week", explode(complete_weeks(settings)))
        .groupBy("tag", "week")
        .agg(
            *[
                sum_where(col("changed") <= week, metric).alias(metric)
                for metric in metrics
            ]
        )
    )

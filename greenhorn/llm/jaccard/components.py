"""Connected components by hooking and shortcutting, implemented as iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from greenhorn.llm.joins import join_salted
from greenhorn.sources.scratch import Scratch


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each node of a (``doc_id``, ``other_id``) edge list with its ``component``, the smallest reachable id.

    In each iteration, a node hooks onto its smallest neighbour. That edge is redirected to the neighbour's parent, and
    every other edge to the parents of its endpoints. Paths shrink geometrically until every component is a star.
    """
    high, low = col("high"), col("low")
    pairs = edge_list.select("doc_id", "other_id")
    while True:
        ordered = pairs.select(
            greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
        )
        edges = scratch.keep(ordered.filter(high != low).distinct(), "edges")
        endpoints = edges.select(explode(array(high, low)).alias("doc_id"), low)
        nodes = endpoints.groupBy("doc_id").agg(
            F.min(low).alias("component"), count("*").alias("degree")
        )
        nodes = scratch.keep(nodes, "parents")
        if not nodes.filter(
            (col("component") < col("doc_id")) & (col("degree") > 1)
        ).count():
            return nodes.drop("degree")
        for join_key, salt_col in (("high", "low"), ("low", "high")):
            parents = nodes.toDF(join_key, f"{join_key}_parent", "degree")
            edges = join_salted(
                edges, parents, [join_key], size="degree", spread_by=salt_col
            ).drop("degree")
        new_endpoint = when(col("high_parent") == low, high).otherwise(
            col("high_parent")
        )
        pairs = edges.select(new_endpoint.alias("moved"), "low_parent")

"""Blocking for the similarity join: any two matching documents share a block. No step produces false negatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    log,
    posexplode,
    sequence,
    when,
)

from greenhorn.functions.numeric import sum_where
from greenhorn.llm.jaccard.shingles import Similarity, shingle_sets
from greenhorn.llm.joins import broadcast_if_few, join_salted
from greenhorn.sources.scratch import Scratch

BLOCK_KEYS = ["leader", "size_class"]
SIZE_CLASS_GROWTH = 1.03
# The prefilter samples this multiple of the fraction of shingles that a document can lose and still match.
SCREENING_DEPTH = 1.6


def prefilter_documents(
    texts: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return each ``doc_id`` with the ``size`` of its shingle set and a ``may_link`` flag marking match candidates.

    A shingle unique to one document cannot contribute to any overlap. Unique shingles are counted in the same range
    of the hash space for all documents, which prunes those with a lot of unique text at a fraction of the cost of a
    full shuffle. The set size is carried as an extra row, so texts are read once and shingles are not materialized.
    """
    size = col("size")
    is_shingle = col("size").isNull()
    sets = shingle_sets(
        texts,
        similarity.words,
        SCREENING_DEPTH * max(100 - similarity.percent, 1) / 100,
    )
    exploded = sets.select(
        "doc_id",
        size,
        posexplode(array_prepend("shingles", col("doc_id"))).alias("at", "key"),
    )
    doc_freqs = exploded.groupBy("key", when(col("at") == 0, size).alias("size"))
    doc_freqs = doc_freqs.agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    doc_stats = (
        doc_freqs.filter(~is_shingle | (col("holders") == 1))
        .groupBy("doc_id")
        .agg(
            F.max(size).alias("size"),
            count_if(is_shingle).alias("private"),
            sum_where(~is_shingle, "holders").alias("texts"),
        )
    )
    passes_filter = similarity.may_link(size - col("private"), size) | (
        col("texts") > 1
    )
    is_candidate = passes_filter & (size > 0) & col("doc_id").isNotNull()
    return _materialize_and_clean_shuffle(
        doc_stats.select("doc_id", size, is_candidate.alias("may_link")),
        "set_sizes",
        scratch,
    )


def block_members(
    sets: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Assign each materialized ``set`` to its blocks, with its ``size``, ``typicality`` and ``indexed`` flag in each.

    This is prefix filtering with shingles ordered by ascending document frequency. Two matching sets share a block
    keyed by the ``leader`` of their first common shingle, which is the smallest set id containing that shingle.
    Near-duplicates share most leaders, so each set lands in few blocks, and common boilerplate sorts too late to
    form a block.

    A set's ``reach`` for a leader is the length of its suffix starting at that leader's first shingle, an upper bound
    on the overlap of pairs in that block. The smaller set of a pair is indexed in its own size class, and the larger
    one probes every size class that its reach allows.
    """
    shingle_counts = _count_rare_shingles(sets, similarity, scratch)
    running_count = F.sum("count").over(
        Window.partitionBy("set").orderBy("holders", "leader")
    )
    suffixes = shingle_counts.withColumn(
        "reach", col("size") - running_count + col("count")
    ).filter(col("holders") > 1)
    suffixes = suffixes.groupBy("set", "size", "leader").agg(
        F.max("reach").alias("reach")
    )

    size = col("size")
    max_overlap = col("reach")
    percent = similarity.percent
    min_size = expr(f"({percent} * size + 99) div 100")
    max_size = expr(f"least(size, {100 + percent} * reach div {percent} - size)")
    members = suffixes.filter(similarity.may_link(max_overlap, size))
    members = members.withColumn(
        "size_class", explode(sequence(_size_class(min_size), _size_class(max_size)))
    )
    is_indexed = similarity.links(max_overlap, size, size) & (
        col("size_class") == _size_class(size)
    )
    return members.select(
        *BLOCK_KEYS,
        "set",
        "size",
        (max_overlap / size).alias("typicality"),
        is_indexed.alias("indexed"),
    )


def _count_rare_shingles(
    sets: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Count each set's rarer shingles by document frequency (``holders``) and ``leader``, and attach its ``size``.

    For a shingle in at most two sets, the min and max set ids identify those sets without a join. Most sets have
    enough such shingles that no more frequent one can be the first common shingle of a match. Only the remaining sets
    are joined with the frequency table.
    """
    shingle = explode("shingles").alias("shingle")
    doc_freqs = (
        sets.select("set", shingle)
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("set").alias("leader"),
            F.max("set").alias("last"),
        )
    )
    common_shingle = when(col("holders") > 2, col("shingle")).alias("shingle")
    counts = doc_freqs.groupBy(common_shingle, "holders", "leader", "last").count()
    counts = _materialize_and_clean_shuffle(counts, "shingle_holders", scratch)

    set_id = explode(array_distinct(array("leader", "last"))).alias("set")
    rare_counts = counts.filter(col("shingle").isNull()).select(
        set_id, "holders", "leader", "count"
    )
    sizes = sets.select("set", "size")
    set_stats = sizes.join(
        rare_counts.groupBy("set").agg(F.sum("count").alias("rare")), "set", "left"
    ).fillna({"rare": 0})
    pending_ids = set_stats.filter(
        similarity.may_link(col("size") - col("rare"), col("size"))
    ).select("set")
    pending_sets = sets.join(
        broadcast_if_few(scratch.keep(pending_ids, "unfinished_sets")), "set", "semi"
    )
    common_freqs = counts.select("shingle", "holders", "leader").dropna()
    joined = join_salted(
        pending_sets.select("set", shingle),
        common_freqs,
        ["shingle"],
        size="holders",
        spread_by="set",
    )
    return rare_counts.union(joined.groupBy("set", "holders", "leader").count()).join(
        sizes, "set"
    )


def _materialize_and_clean_shuffle(
    df: DataFrame, name: str, scratch: Scratch
) -> DataFrame:
    """Materialize ``df`` and trigger a JVM GC, since Spark only deletes shuffle files after garbage collection."""
    materialized = scratch.keep(df, name)
    scratch.spark._jvm.System.gc()
    return materialized


def _size_class(size: Column) -> Column:
    return floor(log(SIZE_CLASS_GROWTH, size)).cast("int")

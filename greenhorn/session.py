"""Spark session configuration and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A single user or question can account for a large share of all rows. Split skewed partitions in shuffle joins,
# even if the downstream aggregation then needs an extra shuffle.
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Use a shuffled hash join to avoid sorting when every partition on one side is within this size at runtime.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
# Cap partition discovery parallelism so that listing a date-partitioned table does not launch one task per directory.
FILE_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}
# Cap the size of Arrow batches sent to Python. Ten thousand text rows would be tens of MB, and an executor holds
# several copies off-heap: in Arrow buffers, in socket buffers, and in each Python worker.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# At planning time, Spark estimates table size from compressed files, but votes are 20x larger in memory.
# Broadcast only tiny tables based on that estimate, and let AQE broadcast others based on runtime statistics.
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
BROADCAST_CONF = {
    BROADCAST_THRESHOLD_KEY: "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}

# For iterative algorithms that manage their own partitioning. Each query is planned once and runs as one job,
# identical shuffles are reused, and identical stages share generated code.
FIXED_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    BROADCAST_THRESHOLD_KEY: "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.exchange.reuse": "true",
    "spark.sql.leafNodeDefaultParallelism": "1",
    "spark.sql.codegen.useIdInClassName": "false",
}
# Let sessions that differ only in configuration share generated code and Python workers.
ARTIFACT_SHARING_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
MAX_CONCURRENT_ACTIONS = 10

_session_conf_lock = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName("greenhorn").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_default_conf(builder.getOrCreate())


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the default configuration that the jobs rely on, without overriding explicitly set values."""
    defaults = SKEW_JOIN_CONF | HASH_JOIN_CONF | FILE_LISTING_CONF | ARROW_BATCH_CONF
    if spark.conf.get(BROADCAST_THRESHOLD_KEY, None) is None:
        defaults |= BROADCAST_CONF
    if is_local(spark):
        defaults[SHUFFLE_PARTITIONS_KEY] = str(cores(spark))
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_fixed_plan_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone ``spark`` for an iterative algorithm, using ``num_partitions`` partitions for shuffles and scans.

    Tables cached in the clone stay co-partitioned with each iteration's data. Other work in ``spark`` is unaffected.
    """
    return clone_session(
        spark,
        FIXED_PLAN_CONF
        | dict.fromkeys(
            [SHUFFLE_PARTITIONS_KEY, SCAN_PARTITIONS_KEY], str(num_partitions)
        ),
    )


def clone_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark``, overridden by ``conf``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | ARTIFACT_SHARING_CONF | conf).items():
        if inherited_conf.get(key) != value:
            # A builder can leave application-level settings in the session conf, where they have no effect.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to run with the configuration of ``spark``, relying on a union using its left side's session."""
    return spark.read.schema(df.schema).parquet().limit(0).union(df)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, taken as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for sizing stages that are compute-heavy relative to their input size."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def narrower_shuffles(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily cap the session's shuffle partition count at ``most``."""
    with _session_conf_lock:
        original_partitions = get_shuffle_partitions(spark)
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, min(original_partitions, most))
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, so that their Spark jobs share the executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from greenhorn.operators.skill import replay
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.session import build_session
from greenhorn.sources.scratch import Scratch
from tests.expected import ExpectedResults
from tests.sites import SiteBuilder, generate_random_site

hypothesis_settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session in a time zone that is far from UTC and observes DST. Results must not depend on the zone."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def with_conf(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session configuration for one test."""
    original_conf = {}

    def set_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scratch(spark) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def rating_tasks(monkeypatch) -> dict[str, int]:
    """The number of tasks each tag's matches were partitioned across in the test's latest replay."""
    task_counts = {}
    original_partitioner = replay.dealt_to_tasks

    def spy(df, *args):
        partitioned = original_partitioner(df, *args)
        if "players" in df.columns:
            task_counts.update(
                partitioned.select("tag", spark_partition_id())
                .distinct()
                .groupBy("tag")
                .count()
                .collect()
            )
        return partitioned

    monkeypatch.setattr(replay, "dealt_to_tasks", spy)
    return task_counts


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_site(samples) -> ExpectedResults:
    return ExpectedResults(str(samples / "sf0.01"))


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> ExpectedResults:
    """A small synthetic site with many edge cases."""
    return ExpectedResults(
        generate_random_site(seed=7).write(tmp_path_factory.mktemp("odd_site"))
    )


@pytest.fixture(scope="session")
def odd_tables(spark, odd_site) -> Tables:
    """The derived tables of ``odd_site``, with labels and contests already materialized."""
    return Tables.open(spark, odd_site.folder, DEFAULTS).keep(
        "expert_scores", "question_contests"
    )


@pytest.fixture
def tables_of(spark, tmp_path_factory) -> Callable[..., Tables]:
    """A factory that writes a ``SiteBuilder`` site and opens its derived tables."""

    def open_site(site: SiteBuilder, settings=DEFAULTS) -> Tables:
        return Tables.open(spark, site.write(tmp_path_factory.mktemp("site")), settings)

    return open_site

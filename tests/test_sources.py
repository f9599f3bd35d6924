"""Tests for reading raw tables and storing derived tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from greenhorn.sources import schemas
from greenhorn.sources.corpus import Corpus
from greenhorn.sources.ranges import MAX_RANGES, IdRanges
from greenhorn.sources.schemas import Table, TableError
from greenhorn.sources.scratch import CHECKPOINT_DIR_KEY, Scratch, get_checkpoint_root
from greenhorn.sources.store import TableStore
from greenhorn.sources.versions import KeyedTable
from tests.compare import to_sorted_tuples
from tests.faults import stopping_before_file
from tests.sites import EDGE_CASE_TAGS, SiteBuilder, create_contests_df, day

PER_TAG_TABLE = Table(
    "per_tag", "tag string, id bigint", ("tag", "id"), divided_by="tag"
)
COUNTERS_TABLE = Table("counters", "name string, total bigint", ("name",))


@pytest.mark.parametrize(
    ("users", "complaint"),
    [
        ({"id": [1]}, "site_users: column creation_date is missing"),
        (
            {"id": ["1"], "creation_date": [day(0)]},
            "site_users: column id is string, not bigint",
        ),
    ],
)
def test_validation_reports_raw_table_with_invalid_schema(
    spark, tmp_path, users, complaint
):
    SiteBuilder().write(tmp_path)
    pq.write_table(pa.table(users), tmp_path / "site_users.parquet")
    with pytest.raises(TableError, match=complaint):
        Corpus(spark, str(tmp_path)).validate()


def test_validation_reports_missing_raw_table(spark, tmp_path):
    with pytest.raises(TableError, match="post_votes is missing"):
        Corpus(spark, str(tmp_path)).validate([schemas.VOTES])


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [([("a", 1)] * 2, "comes 2 times"), ([("a", None)], "holds a null")],
)
def test_rejects_duplicate_keys_and_nulls(spark, rows, complaint):
    with pytest.raises(TableError, match=complaint):
        PER_TAG_TABLE.check_rows(
            spark.createDataFrame([("b", 1), *rows], PER_TAG_TABLE.ddl)
        )


def test_tag_partitions_round_trip_and_are_overwritten_individually(spark, tmp_path):
    tags = [*EDGE_CASE_TAGS, "", " c", "_hidden", "null", "x" * 500]
    store = TableStore(spark, str(tmp_path))
    store.replace(
        PER_TAG_TABLE,
        spark.createDataFrame([(tag, 1) for tag in tags], PER_TAG_TABLE.ddl),
    )
    assert len(
        {
            partition.name.lower()
            for partition in (tmp_path / "per_tag").glob("tag_folder=*")
        }
    ) == len(tags)

    updates_df = spark.createDataFrame([("c#", 2), ("c", 2)], PER_TAG_TABLE.ddl)
    store.replace_tag(PER_TAG_TABLE, updates_df, "c#")
    store.replace_tag(PER_TAG_TABLE, updates_df, "c++")

    assert to_sorted_tuples(store.read(PER_TAG_TABLE)) == sorted(
        (tag, 2 if tag == "c#" else 1) for tag in tags if tag != "c++"
    )
    assert to_sorted_tuples(store.read_tag(PER_TAG_TABLE, "a/b=c")) == [("a/b=c", 1)]


def test_replace_removes_stale_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path, with_conf
):
    with_conf({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store = TableStore(spark, str(tmp_path))
    for rows in ([("old", 1)], [("new", 1)], []):
        store.replace(PER_TAG_TABLE, spark.createDataFrame(rows, PER_TAG_TABLE.ddl))
        assert to_sorted_tuples(store.read(PER_TAG_TABLE)) == rows


def test_read_dates_prunes_partitions_outside_range(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = schemas.QUESTION_CONTESTS
    store.replace(
        table,
        create_contests_df(
            spark,
            *(
                {"rank_id": [1], "asked": day(offset)}
                for offset in (0.999, 1, 3.999, 4)
            ),
        ),
    )
    for excluded_date in ("2008-07-31", "2008-08-04"):
        # Add a corrupt file so the read fails if this partition is scanned.
        (
            tmp_path / table.name / f"question_date={excluded_date}" / "broken.parquet"
        ).write_text("not parquet")

    assert to_sorted_tuples(
        store.read_dates(table, date(2008, 8, 1), date(2008, 8, 3)).select("id")
    ) == [(1,), (2,)]
    assert store.read_dates(table, date(2008, 8, 2), date(2008, 8, 2)).isEmpty()


def test_small_table_is_written_in_parallel_with_one_file_per_date(spark, tmp_path):
    contests = create_contests_df(
        spark, *({"rank_id": [1, 2], "asked": day(offset)} for offset in range(200))
    )
    TableStore(spark, str(tmp_path)).replace(schemas.QUESTION_CONTESTS, contests)

    task_ids = [file.name.split("-")[1] for file in tmp_path.rglob("part-*.parquet")]
    assert len(task_ids) == 200
    assert len(set(task_ids)) >= min(2, spark.sparkContext.defaultParallelism)


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "SNAPSHOT_EVERY", 2)
    table, expected = KeyedTable(spark, str(tmp_path), COUNTERS_TABLE), {}
    assert table.read().isEmpty()
    for version, changes in enumerate(
        [{"a": 1, "b": 2}, {"a": 0, "c": 3}, {"b": 0}, {"a": 5}, {}]
    ):
        changes_df = spark.createDataFrame(list(changes.items()), COUNTERS_TABLE.ddl)
        table.upsert(changes_df, 10 * version, remove_if=col("total") == 0)
        expected = {
            name: total for name, total in (expected | changes).items() if total
        }
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
    assert len(list((tmp_path / COUNTERS_TABLE.name).glob("version-*"))) == 4


def test_id_ranges_tightly_cover_batch_ids(spark):
    batch = spark.createDataFrame([(-7,), (40_000,), (40_003,), (99_000,)], "id bigint")
    covered_df = spark.range(-100, 100_000).filter(IdRanges(batch, "id").cover("id"))
    assert to_sorted_tuples(covered_df) == [
        (-7,),
        (40_000,),
        (40_001,),
        (40_002,),
        (40_003,),
        (99_000,),
    ]
    assert spark.range(9).filter(IdRanges(batch.limit(0), "id").cover("id")).isEmpty()
    assert (
        str(IdRanges(spark.range(5, 100_000, 7), "id").cover("id")).count(">=")
        <= MAX_RANGES
    )


def test_id_ranges_include_extreme_ids_and_exclude_widest_gaps(spark):
    ids = [-(2**63), 2**63 - 1, 0, *range(1000, 90_000, 700)]
    ranges = IdRanges(
        spark.createDataFrame([(value,) for value in [*ids, None]], "id bigint"), "id"
    )

    probe_df = spark.createDataFrame(
        [(value,) for value in [*ids, -(10**9), 10**12]], "id bigint"
    )
    assert sorted(
        row.id for row in probe_df.filter(ranges.cover("id")).collect()
    ) == sorted(ids)


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTERS_TABLE)
    increment = spark.createDataFrame([("a", 1)], COUNTERS_TABLE.ddl)
    table.merge(increment, 0)
    with stopping_before_file("_finished/1"):
        table.merge(increment, 1)
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    for _ in range(2):
        table.merge(increment, 1)
    assert to_sorted_tuples(table.read()) == [("a", 2)]


def test_scratch_dir_is_under_checkpoint_root_and_deletes_only_its_own_files(spark):
    with Scratch(spark) as outer:
        checkpointed_df = outer.keep(spark.range(3), "numbers")
        with Scratch(spark) as inner:
            file = Path(
                urlparse(inner.keep(checkpointed_df, "copy").inputFiles()[0]).path
            )
            assert file.is_relative_to(urlparse(get_checkpoint_root(spark).path).path)
        assert not file.exists()
        assert checkpointed_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    def mock_cluster_session(conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_root(
            mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
        ).path
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(mock_cluster_session({}))

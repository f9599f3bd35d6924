"""Tests that each pipeline stage drops exactly the rows it targets. The toxic and low-quality texts are synthetic."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from greenhorn.llm import joins
from greenhorn.llm.joins import join_salted
from greenhorn.llm.selection import keep_representatives
from tests.compare import get_query_plan
from tests.llm.texts import assert_same_rows, prose, words

CLEAN = set(range(100, 220))
TOXIC = set(range(300, 320))
JUNK = set(range(400, 415))
SHORT = {500, 501, 502}
EXACT_COPIES, NEAR_COPIES = {1, 2}, {600, 601}


def make_pipeline_documents() -> list[tuple]:
    rows = [(doc_id, prose(doc_id, 150)) for doc_id in CLEAN - {219}] + [
        (219, prose(219, 30_000))
    ]
    rows += [
        (doc_id, prose(doc_id, 90) + " You stupid, worthless idiot.")
        for doc_id in TOXIC
    ]
    rows += [(doc_id, "$$$ ".join(words(doc_id, 90))) for doc_id in JUNK]
    rows += zip(SHORT, [None, "", "too short"])
    rows += [(doc_id, prose(100, 150)) for doc_id in EXACT_COPIES]
    rows += [(doc_id, prose(101, 150) + f" Added {doc_id}.") for doc_id in NEAR_COPIES]
    return [*rows, (102, prose(102, 150)), (None, prose(7, 150))]


@pytest.fixture
def folder(tmp_path) -> str:
    labelled_ids = sorted(CLEAN | TOXIC)[::2]
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in TOXIC) for doc_id in labelled_ids],
        }
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, table, scratch, folder):
    docs_df = table(make_pipeline_documents())
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [TOXIC, JUNK | SHORT, EXACT_COPIES, NEAR_COPIES], strict=True
    ):
        filtered_df = scratch.keep(stage(spark, docs_df, folder), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            row.doc_id for row in docs_df.subtract(filtered_df).collect()
        } == dropped_ids, name
        docs_df = filtered_df
    expected = [(doc_id,) for doc_id in [*CLEAN, None]]
    assert_same_rows(docs_df.select("doc_id"), expected)
    assert_same_rows(
        pack(spark, docs_df, folder).filter("start = 0").select("doc_id"), expected
    )


def test_pipeline_on_empty_input(spark, table, folder):
    table([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_pipeline_on_sample_data(spark, sample_dir, sample_sql):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    texts = [
        text
        for doc_id, text in sample_sql("SELECT doc_id, text FROM documents")
        if doc_id in packed_ids
    ]
    flagged_ids = {
        doc_id
        for (doc_id,) in sample_sql(
            "SELECT doc_id FROM labels WHERE toxic = 1 OR quality = 0"
        )
    }
    assert len(set(texts)) == len(texts) > 600
    assert len(packed_ids & flagged_ids) <= 0.1 * len(flagged_ids)


def test_deduplicates_when_decisions_exceed_broadcast_limit(
    table, monkeypatch, with_conf
):
    monkeypatch.setattr(
        joins, "broadcast_if_few", partial(joins.broadcast_if_few, most=0)
    )
    with_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    docs_df = table([(1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")])
    decisions_df = table(
        [(1, True), (2, False), (3, True), (3, True), (None, False)],
        "doc_id long, kept boolean",
    )
    deduplicated_df = keep_representatives(docs_df, decisions_df).select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated_df, [(1, "a"), (3, "c")])
    assert "Broadcast" not in get_query_plan(deduplicated_df)


def test_salted_join_spreads_skewed_key_across_partitions(spark, with_conf):
    with_conf(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    joined_df = join_salted(
        skewed_df,
        skewed_df.groupBy("key").count(),
        ["key"],
        size="count",
        spread_by="id",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 12_000

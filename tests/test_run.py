"""Tests for the resumable pipeline, incremental updates of stored results, and the CLI."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from greenhorn import SkillSettings
from greenhorn.cli import main
from greenhorn.plans import skill_step
from greenhorn.plans.run import STEPS, PipelineRun
from greenhorn.plans.upkeep import GraphStore, RatingStore
from greenhorn.queries import DEFAULTS
from greenhorn.sources import schemas
from greenhorn.sources.schemas import TableError
from greenhorn.sources.scratch import get_checkpoint_root
from tests.compare import assert_tables_equal, to_sorted_tuples
from tests.faults import stopping_before_file

RUN_DATE_ARGS = ["--run-date", "2011-01-01"]


@pytest.fixture(scope="module")
def finished_store(spark, odd_site, tmp_path_factory) -> Path:
    store_dir = tmp_path_factory.mktemp("store")
    assert (
        main(
            [
                "run",
                "--input",
                odd_site.folder,
                "--store",
                str(store_dir),
                *RUN_DATE_ARGS,
            ]
        )
        == 0
    )
    return store_dir


@pytest.fixture
def run(spark, odd_site, finished_store, tmp_path) -> PipelineRun:
    """Return a pipeline run backed by its own copy of ``finished_store``."""
    return PipelineRun(
        spark,
        DEFAULTS,
        str(shutil.copytree(finished_store, tmp_path / "store")),
        odd_site.folder,
    )


def test_resuming_completed_run_is_noop(run):
    table_names = [table.name for step in STEPS.values() for table in step.writes]
    assert run.resume() == []
    assert set(run.store.folder.names()) == {"_receipts", "_progress", *table_names}


def test_resume_reruns_partially_written_step_and_downstream_steps(
    spark, run, odd_site
):
    checkpoints_before = set(get_checkpoint_root(spark).names())
    with stopping_before_file("skill_feature.json", writes_allowed=1):
        run.resume(["skill"], force=True)
    with pytest.raises(TableError, match="run the step skill first"):
        run.resume(["export"])

    assert run.resume() == ["skill", "export"]
    assert_tables_equal(
        run.read(schemas.EXPERT_DATASET),
        odd_site.table("expert_dataset"),
        absolute=1e-6,
    )
    assert set(get_checkpoint_root(spark).names()) <= checkpoints_before


def test_changing_input_dir_invalidates_completed_step(
    spark, finished_store, sample_site
):
    assert PipelineRun(spark, DEFAULTS, str(finished_store)).is_finished("preprocess")
    assert not PipelineRun(
        spark, DEFAULTS, str(finished_store), sample_site.folder
    ).is_finished("preprocess")


def test_step_rejects_tables_from_another_run_date(spark, finished_store):
    later_run = PipelineRun(
        spark, replace(DEFAULTS, run_date=date(2011, 2, 1)), str(finished_store)
    )
    with pytest.raises(TableError, match="out of date for run date 2011-02-01"):
        later_run.resume(["pagerank"])
    with pytest.raises(TableError, match="no input folder"):
        later_run.resume()


@pytest.mark.parametrize(
    ("step", "table"),
    [("pagerank", schemas.PAGERANK_FEATURE), ("skill", schemas.SKILL_FEATURE)],
)
def test_rejects_duplicate_users_and_preserves_existing_standings(
    run, odd_site, scratch, step, table
):
    labels_df = scratch.keep(run.read(schemas.EXPERT_SCORES), "labels")
    run.store.replace(schemas.EXPERT_SCORES, labels_df.union(labels_df))

    with pytest.raises(TableError, match="comes 2 times"):
        run.resume([step], force=True)

    assert_tables_equal(run.read(table), odd_site.table(table.name), absolute=1e-6)


def test_interrupted_skill_step_resumes_from_last_complete_checkpoint(
    spark, run, odd_site, monkeypatch
):
    frequent_checkpoint_settings = replace(
        DEFAULTS, skill=SkillSettings(save_entries=300)
    )
    run.skill_progress().forget()
    with stopping_before_file("even.json", writes_allowed=3):
        PipelineRun(spark, frequent_checkpoint_settings, run.store.folder.path).skill()
    checkpoint_week = run.skill_progress().saved_week()
    replayed_weeks = []
    scanned_partitions = set()

    def spy_replay(matches_df, *args, original_replay=skill_step.replay_matches):
        replayed_weeks.extend(to_sorted_tuples(matches_df.select("week")))
        scanned_partitions.update(
            Path(file).parent.name for file in matches_df.inputFiles()
        )
        return original_replay(matches_df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(skill_step, "replay_matches", spy_replay)
        patch.delattr(PipelineRun, "read")
        for _ in range(2):
            run.skill()

    pending_contests = [
        row
        for row in odd_site.rows("tagged_contests")
        if checkpoint_week < row["week"] <= 52
    ]
    matches = [
        row for row in pending_contests if row["accept_id"] in row["rank_id"]
    ] + [row for row in pending_contests if row["rank"][1:]]
    assert 0 < checkpoint_week < 40
    assert replayed_weeks == sorted((row["week"],) for row in matches)
    assert scanned_partitions == {f"week={row['week']}" for row in matches}
    assert_tables_equal(
        run.read(schemas.SKILL_FEATURE), odd_site.table("skill_feature"), absolute=1e-6
    )
    later_run = PipelineRun(
        spark, replace(DEFAULTS, run_date=date(2011, 2, 1)), run.store.folder.path
    )
    assert later_run.skill_progress().saved_week() is None


def test_rerank_overwrites_only_the_target_tag_partition(run, odd_site):
    def get_file_mtimes() -> dict[Path, int]:
        parquet_files = Path(run.store.folder.path, "pagerank_feature").rglob(
            "*.parquet"
        )
        return {file: file.stat().st_mtime_ns for file in parquet_files}

    mtimes_before = get_file_mtimes()
    with stopping_before_file("pagerank_feature.json", writes_allowed=1):
        run.pagerank("c")
    assert not run.is_finished("pagerank")
    assert main(["rerank", "c", "--store", run.store.folder.path, *RUN_DATE_ARGS]) == 0

    (rewritten_partition,) = {
        file.parent for file, _ in mtimes_before.items() ^ get_file_mtimes().items()
    }
    assert to_sorted_tuples(
        run.spark.read.parquet(str(rewritten_partition)).select("tag").distinct()
    ) == [("c",)]
    assert_tables_equal(
        run.read(schemas.PAGERANK_FEATURE),
        odd_site.table("pagerank_feature"),
        absolute=1e-6,
    )
    assert not run.is_finished("export")


def test_graph_store_accepts_overlapping_batches_and_rejects_gaps(
    spark, odd_tables, odd_site, tmp_path
):
    store = GraphStore(spark, str(tmp_path))
    edges_df = odd_tables.kept("contest_edges")
    store.merge(edges_df, range(1))
    with pytest.raises(ValueError, match="week 1 must be merged before week 5"):
        store.merge(edges_df, range(5, 9))
    with stopping_before_file("_finished/30"):
        store.merge(edges_df, range(1, 30))
    assert store.weeks_merged() == 1

    for weeks in (range(1, 20), range(10, 53), range(53)):
        store.merge(edges_df, weeks)

    assert_tables_equal(store.read(), odd_site.table("graph_weekly_merge"))


def test_rating_store_recovers_from_failure_between_history_and_ratings_commits(
    spark, odd_tables, odd_site, tmp_path
):
    store = RatingStore(spark, str(tmp_path), DEFAULTS)
    contests_df = odd_tables.question_contests
    with pytest.raises(TableError, match="does not exist yet"):
        store.advance(contests_df, 3)
    store.create(odd_tables.starting_ratings)
    with stopping_before_file("ratings/_finished/12"):
        store.advance(contests_df, 11)

    for _ in range(2):
        store.create(odd_tables.starting_ratings)
        store.advance(contests_df, 99)

    assert_tables_equal(
        store.read(), odd_site.table("rating_state_resume"), absolute=1e-6
    )


def test_cli_reports_missing_input(spark, tmp_path, caplog):
    assert (
        main(["run", "--step", "skill", "--store", str(tmp_path), *RUN_DATE_ARGS]) == 1
    )
    assert "step skill failed" in caplog.text
    assert "run the step preprocess first" in caplog.text


def test_cli_runs_query_with_overridden_settings(spark, odd_site, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "top_tags",
                "--input",
                odd_site.folder,
                "--output",
                output_path,
                "--top-k",
                "2",
                *RUN_DATE_ARGS,
            ]
        )
        == 0
    )
    assert {row.tag for row in spark.read.parquet(output_path).collect()} == {"c", "c#"}


def test_cli_trains_models_on_exported_dataset(odd_site, finished_store, tmp_path):
    path_args = [
        "--input",
        odd_site.folder,
        "--store",
        str(finished_store),
        "--models",
        str(tmp_path),
    ]
    assert main(["train", *path_args, "--test-from", "2009-02-01", *RUN_DATE_ARGS]) == 0
    for model in ("classifier", "regression"):
        metrics = json.loads((tmp_path / model / "quality.json").read_text())
        assert (
            sum(split["rows"] for split in metrics)
            == odd_site.table("expert_dataset").num_rows
        )


def test_cli_stream_processes_available_files_idempotently(spark, odd_site, tmp_path):
    (tmp_path / "inbox" / "posts_answers").mkdir(parents=True)
    shutil.copy(
        Path(odd_site.folder) / "posts_answers.parquet",
        tmp_path / "inbox" / "posts_answers",
    )
    path_args = [
        "--input",
        odd_site.folder,
        "--inbox",
        str(tmp_path / "inbox"),
        "--state",
        str(tmp_path / "job"),
    ]
    for _ in range(2):
        assert main(["stream", "content_quality", *path_args, *RUN_DATE_ARGS]) == 0
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "job" / "content_quality")),
        odd_site.table("content_quality"),
    )

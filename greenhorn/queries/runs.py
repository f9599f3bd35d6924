"""End-to-end pipeline steps and maintenance jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from greenhorn.plans import upkeep
from greenhorn.plans.run import STANDING_INPUTS, STEPS, PipelineRun
from greenhorn.plans.tables import Tables
from greenhorn.queries import DEFAULTS
from greenhorn.settings import Settings
from greenhorn.sources import schemas
from greenhorn.sources.scratch import Scratch
from greenhorn.sources.store import TableStore


def _create_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> PipelineRun:
    return PipelineRun(
        spark,
        settings,
        store_dir or Scratch(spark).folder("store"),
        data_dir,
        output_dir,
    )


def _ensure_standing_inputs(run: PipelineRun) -> PipelineRun:
    """Build the label and contest tables if they are missing from the store or stale."""
    if missing := [table for table in STANDING_INPUTS if not run.is_current(table)]:
        run.preprocess(missing)
    return run


def _standings(run: PipelineRun, step: str) -> DataFrame:
    _ensure_standing_inputs(run).resume([step], force=run.is_finished(step))
    return run.read(*STEPS[step].writes)


def _copy_run_with_settings(run: PipelineRun, settings: Settings) -> PipelineRun:
    return PipelineRun(
        run.spark,
        settings,
        run.store.folder.path,
        run.input_dir,
        run.output.folder.path,
    )


def _get_previous_refresh_settings(settings: Settings) -> Settings:
    return replace(
        settings, run_date=settings.run_date - timedelta(settings.refresh_lag_days)
    )


def preprocess_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Step 1: write the five derived tables and return a row count and control total for each."""
    run = _create_run(spark, data_dir, settings, store_dir)
    run.resume(["preprocess"], force=True)
    return run.derived_totals()


def pagerank_feature(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Step 2: write each labelled user's PageRank as of the week their observation period ends."""
    return _standings(_create_run(spark, data_dir, settings, store_dir), "pagerank")


def skill_feature(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Step 3: write each answerer's rating, with conservative skill as of the week their observation period ends."""
    return _standings(_create_run(spark, data_dir, settings, store_dir), "skill")


def pagerank_tag_rerun(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Write all tags' PageRank for the previous refresh date, then recompute only the first tag for the run date."""
    previous_run = _create_run(
        spark, data_dir, _get_previous_refresh_settings(settings), store_dir
    )
    _standings(previous_run, "pagerank")
    run = _ensure_standing_inputs(_copy_run_with_settings(previous_run, settings))
    for tag in list(Tables.open(spark, data_dir, settings).top_tag_counts)[:1]:
        run.pagerank(tag)
    return run.store.read(schemas.DATED_PAGERANK)


def skill_step_resume(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    stop_after_week: int = 30,
) -> DataFrame:
    """Stop the skill step after a given week, resume it in a new run, and return the interim and final checkpoints."""

    def read_checkpoint(run: PipelineRun) -> DataFrame:
        progress = run.skill_progress()
        return progress.read().select(
            lit(progress.saved_week()).cast("long").alias("saved_week"), "*"
        )

    stopped_run = _ensure_standing_inputs(_create_run(spark, data_dir, settings))
    stopped_run.skill(through_week=stop_after_week)
    interim_checkpoint = Scratch(spark).keep(
        read_checkpoint(stopped_run), "standings_at_stop"
    )
    restarted_run = _copy_run_with_settings(stopped_run, settings)
    restarted_run.resume(["skill"])
    return interim_checkpoint.union(
        read_checkpoint(restarted_run).filter(col("saved_week") > stop_after_week)
    )


def expert_dataset(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Final step: run any unfinished steps, then export the label and 34 early features per tag and user."""
    run = _create_run(spark, data_dir, settings, store_dir, output_dir)
    run.resume()
    return run.read(schemas.EXPERT_DATASET)


def full_run_with_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stop the pipeline after step 2, resume it in a new run, and return the export totals per tag."""
    stopped_run = _create_run(spark, data_dir, settings)
    stopped_run.resume(["preprocess", "pagerank"])
    restarted_run = _copy_run_with_settings(stopped_run, settings)
    restarted_run.resume()
    return restarted_run.export_totals()


def dataset_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export for the previous refresh date and then the run date, and report new users and changed standings."""
    previous_run = _create_run(
        spark, data_dir, _get_previous_refresh_settings(settings)
    )
    previous_run.resume()
    return upkeep.refresh_dataset(
        _copy_run_with_settings(previous_run, settings), Scratch(spark)
    )


def judge_cohort_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load every tag's evaluation cohort for the previous refresh date, then reload only the first tag."""
    tables = Tables.open(spark, data_dir, settings)
    store = TableStore(spark, tables.scratch.folder("store"))
    upkeep.load_judge_cohort(
        Tables.open(spark, data_dir, _get_previous_refresh_settings(settings)), store
    )
    if first_tag := next(iter(tables.top_tag_counts), None):
        upkeep.load_judge_cohort(tables, store, first_tag)
    return store.read(schemas.JUDGE_COHORT)


def graph_weekly_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    weeks_per_delivery: int = 18,
) -> DataFrame:
    """Merge the weekly edges into a stored graph in batches, replaying the last batch to exercise idempotency."""
    tables = Tables.open(spark, data_dir, settings).keep("contest_edges")
    graph = upkeep.GraphStore(spark, tables.scratch.folder("store"))
    weeks = settings.weeks
    batches = [
        weeks[start : start + weeks_per_delivery]
        for start in weeks[::weeks_per_delivery]
    ]
    for batch in batches + batches[-1:]:
        graph.merge(tables.contest_edges, batch)
    return graph.read()


def rating_state_resume(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    stop_after_week: int = 26,
) -> DataFrame:
    """Replay the ratings through ``stop_after_week``, checkpoint them, then restart and finish from the checkpoint."""
    tables = Tables.open(spark, data_dir, settings).keep("question_contests")
    store_dir = tables.scratch.folder("store")
    stopped_store = upkeep.RatingStore(spark, store_dir, settings)
    stopped_store.create(tables.starting_ratings)
    stopped_store.advance(tables.question_contests, stop_after_week)
    restarted_store = upkeep.RatingStore(spark, store_dir, settings)
    restarted_store.advance(tables.question_contests, settings.last_week)
    return restarted_store.read()

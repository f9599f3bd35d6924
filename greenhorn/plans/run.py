"""The four-step pipeline from raw tables to the exported training table, restartable at any point."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
)

from greenhorn.functions.tags import tag_array
from greenhorn.operators import features
from greenhorn.operators.contests import explode_entries
from greenhorn.operators.pagerank.links import build_contest_links
from greenhorn.operators.pagerank.ranks import WeeklyGraphs
from greenhorn.operators.scores import is_expert, judge_cohort
from greenhorn.plans.skill_step import SkillCheckpoint
from greenhorn.plans.tables import Tables
from greenhorn.session import run_concurrently, apply_default_conf
from greenhorn.settings import Settings
from greenhorn.sources import schemas
from greenhorn.sources.corpus import Corpus
from greenhorn.sources.folders import Location
from greenhorn.sources.schemas import Table, TableError
from greenhorn.sources.scratch import Scratch
from greenhorn.sources.store import TableStore

log = logging.getLogger(__name__)

STANDING_INPUTS = (schemas.EXPERT_SCORES, schemas.QUESTION_CONTESTS)
FEATURE_INPUTS = (
    schemas.ANSWER_SCORES,
    schemas.EXPERT_SCORES,
    schemas.CONTENT_QUALITY,
    schemas.TAG_SIMILARITY,
)
DERIVED_TABLES = (*FEATURE_INPUTS, schemas.QUESTION_CONTESTS)
STANDINGS = (schemas.PAGERANK_FEATURE, schemas.SKILL_FEATURE)


@dataclass(frozen=True)
class Step:
    """The stored tables that a step reads and writes."""

    reads: tuple[Table, ...]
    writes: tuple[Table, ...]


STEPS = {
    "preprocess": Step((), DERIVED_TABLES),
    "pagerank": Step(STANDING_INPUTS, (schemas.PAGERANK_FEATURE,)),
    "skill": Step(STANDING_INPUTS, (schemas.SKILL_FEATURE,)),
    "export": Step(FEATURE_INPUTS + STANDINGS, (schemas.EXPERT_DATASET,)),
}
# Steps within a stage are independent and run concurrently.
STAGES = (("preprocess",), ("pagerank", "skill"), ("export",))


class PipelineRun:
    """A pipeline run for one run date and set of directories. Steps share state only through stored tables.

    Each fully written table gets a *receipt*: a JSON manifest recording its lineage (settings, input directory
    and upstream receipt IDs). Receipts identify tables that are partially written, belong to another run date,
    or whose inputs have since been rebuilt. :meth:`resume` rebuilds such tables, and no step reads them.

    Args:
        store_dir: Directory for the derived tables and the PageRank and skill features.
        input_dir: Directory containing the raw tables. Required only by ``preprocess`` and ``export``.
        output_dir: Directory for the training table. Defaults to ``store_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        store_dir: str,
        input_dir: str | None = None,
        output_dir: str | None = None,
    ):
        self.spark = apply_default_conf(spark)
        self.settings = settings
        self.input_dir = input_dir
        self.store = TableStore(spark, store_dir)
        self.output = TableStore(spark, output_dir or store_dir)

    def resume(self, steps: Iterable[str] = STEPS, force: bool = False) -> list[str]:
        """Run the unfinished ``steps``, or all of them if ``force`` is set, and return the names of those executed."""
        requested, executed = set(steps), []
        if unknown := requested - set(STEPS):
            raise ValueError(
                f"unknown steps {sorted(unknown)}; choose from {list(STEPS)}"
            )
        if force and "skill" in requested:
            self.skill_progress().forget()
        for stage in STAGES:
            pending = [
                name
                for name in stage
                if name in requested and (force or not self.is_finished(name))
            ]
            run_concurrently(self.spark, self._run_and_log, pending)
            executed += pending
        return executed

    def is_finished(self, step: str) -> bool:
        """Return whether all of a step's output tables are complete and up to date."""
        return all(map(self.is_current, STEPS[step].writes))

    def is_current(self, table: Table) -> bool:
        """Return whether a table is complete and was built from the current settings and inputs."""
        receipt = self._receipt(table)
        same_corpus = len({receipt.get("input_dir"), self.input_dir} - {None}) < 2
        is_complete = not receipt.get("stale_tags") and self._home(table).has(table)
        return (
            same_corpus
            and is_complete
            and receipt.get("made_from") == self._provenance(table)
        )

    def preprocess(self, target_tables: Collection[Table] = DERIVED_TABLES) -> None:
        """Create or replace the given derived tables (all five by default)."""
        corpus = self._corpus(
            table for table in schemas.RAW_TABLES if table != schemas.COMMENTS
        )
        score_tables = {schemas.ANSWER_SCORES, schemas.EXPERT_SCORES}
        vote_dependents = {*score_tables, schemas.QUESTION_CONTESTS}.intersection(
            target_tables
        )
        with Scratch(self.spark) as scratch:
            tables = Tables(corpus, self.settings, scratch)

            def publish(table: Table) -> None:
                if table in vote_dependents and vote_dependents > {
                    schemas.QUESTION_CONTESTS
                }:
                    tables.keep("vote_tallies")
                if table in score_tables and score_tables.issubset(target_tables):
                    tables.keep("answer_totals")
                self._publish(table, getattr(tables, table.name))

            run_concurrently(self.spark, publish, target_tables)

    def pagerank(self, tag: str | None = None) -> None:
        """Write each labelled user's point-in-time PageRank, per tag.

        If ``tag`` is given, only that tag is recomputed and overwritten, leaving other tags' files untouched. The table
        is considered up to date again once every tag has been recomputed from the current inputs.
        """
        labels, contests = map(self.read, STANDING_INPUTS)
        if tag is not None:
            labels = labels.filter(col("tag") == tag)
            contests = contests.filter(array_contains("tags", tag)).withColumn(
                "tags", tag_array([tag])
            )
        with Scratch(self.spark) as scratch:
            entries = scratch.keep(explode_entries(contests), "entries")
            links = scratch.keep(build_contest_links(entries, self.settings), "links")
            standings = WeeklyGraphs(links, self.settings, scratch).standings(
                judge_cohort(labels, self.settings)
            )
            staged_df = scratch.keep(
                standings.withColumn("run_date", lit(self.settings.run_date)),
                "standings",
            )
            if tag is None:
                self._check_and_publish(schemas.DATED_PAGERANK, staged_df)
            else:
                self._publish_tag(schemas.DATED_PAGERANK, staged_df, tag)

    def skill(self, through_week: int | None = None) -> None:
        """Write every answerer's rating and each labelled user's point-in-time skill, per tag.

        Resumes from the latest checkpoint. If ``through_week`` is given, stops once that week is checkpointed.
        """
        checkpoint = self.skill_progress()
        last_week = self.settings.last_week
        if checkpoint.saved_week() is None:
            labels, contests = map(self.read, STANDING_INPUTS)
            checkpoint.begin(contests, judge_cohort(labels, self.settings))
        checkpoint.advance(last_week if through_week is None else through_week)
        if checkpoint.saved_week() == last_week:
            self._check_and_publish(
                schemas.SKILL_FEATURE, checkpoint.read(), nullable=("judge_date",)
            )

    def skill_progress(self) -> SkillCheckpoint:
        """Return the skill step's checkpoint for this run date and the current input tables."""
        checkpoint_dir = self.store.folder / "_progress" / "skill"
        return SkillCheckpoint(
            checkpoint_dir, self.settings, self._provenance(schemas.SKILL_FEATURE)
        )

    def export(self) -> None:
        """Write the training table, partitioned by tag."""
        inputs = {table.name: self.read(table) for table in STEPS["export"].reads}
        corpus = self._corpus(
            [schemas.USERS, schemas.QUESTIONS, schemas.ANSWERS, schemas.COMMENTS]
        )
        with Scratch(self.spark) as scratch:
            tables = Tables(corpus, self.settings, scratch)
            for name, df in inputs.items():
                tables.use_stored(name, df)
            standings = tables.pagerank_feature, tables.skill_feature
            dataset = features.expert_dataset(tables.activity_features, *standings)
            self._check_and_publish(
                schemas.EXPERT_DATASET, scratch.keep(dataset, "dataset")
            )

    def read(self, table: Table) -> DataFrame:
        """Read a table produced by this run, raising ``TableError`` if it is missing, incomplete or stale."""
        if not self.is_current(table):
            raise TableError(
                f"table {table.name} is missing, incomplete or out of date for run date "
                f"{self.settings.run_date}: run the step {_get_producer_step(table)} first"
            )
        return self._home(table).read(table)

    def derived_totals(self) -> DataFrame:
        """Return ``(table_name, row_count, check_total)`` for the five derived tables, for reconciling runs."""
        checksum_exprs = {
            schemas.ANSWER_SCORES: col("score"),
            schemas.EXPERT_SCORES: col("score600"),
            schemas.CONTENT_QUALITY: col("word_cnt"),
            schemas.TAG_SIMILARITY: F.round(col("weight") * 1000).cast("long"),
            schemas.QUESTION_CONTESTS: size("rank_id"),
        }
        totals = [
            self.read(table).agg(
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
                coalesce(F.sum(expr), lit(0)).alias("check_total"),
            )
            for table, expr in checksum_exprs.items()
        ]
        return reduce(DataFrame.unionByName, totals)

    def export_totals(self) -> DataFrame:
        """Summarize the training table per tag: user, expert, score and answer totals, and mean PageRank and skill."""
        return (
            self.read(schemas.EXPERT_DATASET)
            .groupBy("tag")
            .agg(
                count("*").alias("users"),
                count_if(is_expert("expert_score", self.settings)).alias("experts"),
                F.sum("expert_score").alias("total_score"),
                F.sum("cnt_a").alias("total_answers"),
                avg("val_u_pgr").alias("mean_pgr"),
                avg("val_u_trs").alias("mean_trs"),
            )
        )

    def _run_and_log(self, step: str) -> None:
        try:
            getattr(self, step)()
        except Exception:
            log.error("step %s failed for %s", step, self.settings.run_date)
            raise
        log.info("step %s succeeded for %s", step, self.settings.run_date)

    def _corpus(self, required_tables: Iterable[Table]) -> Corpus:
        if self.input_dir is None:
            raise TableError(
                "this step reads the raw tables, but no input folder was given"
            )
        corpus = Corpus(self.spark, self.input_dir)
        corpus.validate(required_tables)
        return corpus

    def _home(self, table: Table) -> TableStore:
        return self.output if table == schemas.EXPERT_DATASET else self.store

    def _check_and_publish(
        self, table: Table, staged_df: DataFrame, nullable: tuple[str, ...] = ()
    ) -> None:
        """Validate staged data before publishing, so that a validation failure leaves the existing table intact."""
        table.check_types(staged_df)
        table.check_rows(staged_df, nullable)
        self._publish(table, staged_df)

    def _publish(self, table: Table, df: DataFrame) -> None:
        provenance = self._provenance(table)
        self._receipt_file(table).write_text("{}")
        self._home(table).replace(table, df)
        self._write_receipt(table, provenance)

    def _publish_tag(self, table: Table, df: DataFrame, tag: str) -> None:
        """Overwrite one tag's partition, tracking stale or partially written tags in the receipt."""
        table.check_rows(df)
        receipt = self._receipt(table)
        provenance = self._provenance(table)
        if receipt.get("made_from") == provenance:
            stale_tags = set(receipt.get("stale_tags", ()))
        else:
            existing_dfs = [
                self.store.read(source)
                for source in (schemas.EXPERT_SCORES, table)
                if self.store.has(source)
            ]
            stale_tags = {
                name
                for existing_df in existing_dfs
                for (name,) in existing_df.select("tag").distinct().collect()
            }
        self._write_receipt(table, provenance, stale_tags=sorted(stale_tags | {tag}))
        self.store.replace_tag(table, df, tag)
        self._write_receipt(table, provenance, stale_tags=sorted(stale_tags - {tag}))

    def _write_receipt(
        self, table: Table, provenance: dict, **metadata: list[str]
    ) -> None:
        receipt = {
            "id": uuid.uuid4().hex,
            "input_dir": self.input_dir,
            "made_from": provenance,
            **metadata,
        }
        self._receipt_file(table).write_text(json.dumps(receipt, indent=2))

    def _provenance(self, table: Table) -> dict:
        input_ids = {
            source.name: self._receipt(source).get("id")
            for source in STEPS[_get_producer_step(table)].reads
        }
        return {"settings": self.settings.fingerprint, "tables": input_ids}

    def _receipt_file(self, table: Table) -> Location:
        return self._home(table).folder / "_receipts" / f"{table.name}.json"

    def _receipt(self, table: Table) -> dict:
        return self._receipt_file(table).read_json()


def _get_producer_step(table: Table) -> str:
    return next(
        name
        for name, step in STEPS.items()
        if table.name in (output.name for output in step.writes)
    )

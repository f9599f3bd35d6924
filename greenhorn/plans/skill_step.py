"""Resumable rating replay that checkpoints standings at week boundaries."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from greenhorn.operators.contests import explode_entries
from greenhorn.operators.skill import ratings
from greenhorn.operators.skill.replay import replay_matches
from greenhorn.operators.skill.schedule import MATCHES, build_matches
from greenhorn.settings import Settings
from greenhorn.sources.folders import Location
from greenhorn.sources.schemas import SKILL_FEATURE, TableError
from greenhorn.sources.scratch import Scratch
from greenhorn.sources.store import create_partitioned_writer

log = logging.getLogger(__name__)

CHECKPOINT_SLOTS = ("even", "odd")


class WeeklyMatches:
    """A run's matches, partitioned by week so that reading a range of weeks scans only those partitions."""

    def __init__(self, base_dir: Location):
        self._folder = base_dir / MATCHES.name
        self._sizes = base_dir / f"{MATCHES.name}.json"

    def replace(self, matches: DataFrame) -> None:
        """Overwrite the stored matches and the JSON file of per-week entry counts."""
        writer = create_partitioned_writer(matches, "week")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._folder.path
        )
        self._sizes.write_text(
            json.dumps(
                dict(matches.groupBy("week").agg(F.sum(size("ranks"))).collect())
            )
        )

    def entries(self) -> dict[int, int]:
        """Return the entry count for each week with at least one match."""
        return {
            int(week): count
            for week, count in json.loads(self._sizes.read_text()).items()
        }

    def read(self, weeks: range) -> DataFrame:
        """Read only the partitions for ``weeks``."""
        paths = [
            (self._folder / f"week={week}").path
            for week in self.entries()
            if week in weeks
        ]
        return (
            self._folder.spark.read.schema(MATCHES.ddl)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )


class SkillCheckpoint:
    """A checkpoint of ratings and point-in-time values, with a receipt (JSON manifest) recording the last week rated.

    Initialization stores the matches and checkpoints the initial ratings as the state before week 0. After that, only
    the latest checkpoint and the matches of unprocessed weeks are read.

    Writes alternate between two slots, so the last complete checkpoint stays intact while the next is written. A
    checkpoint is valid only if its provenance (``made_from``) matches the current settings and input tables.
    """

    def __init__(self, checkpoint_dir: Location, settings: Settings, made_from: dict):
        self.folder = checkpoint_dir
        self.settings = settings
        self.made_from = made_from
        self._matches = WeeklyMatches(checkpoint_dir)

    def saved_week(self) -> int | None:
        """Return the last checkpointed week, or ``None`` if there is no valid checkpoint."""
        return max(self._saves(), default=None)

    def read(self) -> DataFrame:
        """Read the standings from the latest checkpoint."""
        if not (slots_by_week := self._saves()):
            raise TableError(
                "the skill step has saved nothing for these settings and tables"
            )
        return self.folder.spark.read.schema(SKILL_FEATURE.ddl).parquet(
            (self.folder / slots_by_week[max(slots_by_week)]).path
        )

    def forget(self) -> None:
        """Invalidate all checkpoints so that the next run starts from week 0."""
        for slot in CHECKPOINT_SLOTS:
            if self._receipt(slot).read_json():
                self._receipt(slot).write_text("{}")

    def begin(self, contests: DataFrame, cohort: DataFrame) -> None:
        """Reset the checkpoints, store the matches built from ``contests`` and checkpoint the initial ratings."""
        self.forget()
        with Scratch(contests.sparkSession) as scratch:
            # The contests are scanned several times, which is faster from a copy that is not partitioned by date.
            contests = scratch.keep(contests, "contests")
            self._matches.replace(build_matches(contests, self.settings))
            initial_ratings = ratings.starting_ratings(
                explode_entries(contests), self.settings.skill
            )
            self._save(ratings.rating_roster(initial_ratings, cohort), -1)

    def advance(self, through_week: int) -> None:
        """Resume the replay through ``through_week``, checkpointing roughly every ``save_entries`` entries."""
        model = self.settings.skill
        weeks = self.settings.weeks[self.saved_week() + 1 : max(through_week + 1, 0)]
        for stage in _split_into_stages(
            self._matches.entries(), weeks, model.save_entries
        ):
            standings = self.read()
            with Scratch(self.folder.spark) as scratch:
                history = replay_matches(
                    self._matches.read(stage), standings, model, scratch
                )
                self._save(
                    ratings.skill_feature(standings, history, self.settings, stage),
                    stage[-1],
                )

    def _save(self, standings: DataFrame, week: int) -> None:
        active_slot = self._saves().get(self.saved_week())
        slot = next(slot for slot in CHECKPOINT_SLOTS if slot != active_slot)
        self._receipt(slot).write_text("{}")
        standings.write.mode("overwrite").parquet((self.folder / slot).path)
        self._receipt(slot).write_text(
            json.dumps({"week": week, "made_from": self.made_from}, indent=2)
        )
        log.info("ratings are saved through week %d", week)

    def _saves(self) -> dict[int, str]:
        receipts = {slot: self._receipt(slot).read_json() for slot in CHECKPOINT_SLOTS}
        return {
            receipt["week"]: slot
            for slot, receipt in receipts.items()
            if receipt.get("made_from") == self.made_from
        }

    def _receipt(self, slot: str) -> Location:
        return self.folder / f"{slot}.json"


def _split_into_stages(
    entries: Mapping[int, int], weeks: range, entries_per_stage: int
) -> Iterator[range]:
    """Split ``weeks`` into consecutive ranges of at least ``entries_per_stage`` entries. The last may have fewer."""
    start_week, entry_count = weeks.start, 0
    for week in weeks:
        entry_count += entries.get(week, 0)
        if entry_count >= entries_per_stage or week == weeks[-1]:
            yield range(start_week, week + 1)
            start_week, entry_count = week + 1, 0

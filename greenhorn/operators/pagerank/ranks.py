"""PageRank for the weekly graphs, and the cohort standings derived from it."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import chain, groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from greenhorn.functions.dates import is_complete_week
from greenhorn.functions.numeric import coalesce_zero
from greenhorn.functions.tags import lookup_by_tag
from greenhorn.operators.pagerank.links import compute_weekly_link_deltas, out_weights
from greenhorn.operators.pagerank.packed import (
    split_into_runs,
    select_packable_graphs,
    solve_packed,
)
from greenhorn.operators.pagerank.solver import (
    GRAPH_KEY,
    NODE_KEY,
    RANKS,
    Chunk,
    Graph,
    split_by_link_count,
    build_chunks,
)
from greenhorn.operators.pagerank.stopping import FixedPointRule, MeanChangeRule
from greenhorn.operators.scores import with_judge_week
from greenhorn.settings import Settings
from greenhorn.sources.scratch import Scratch

log = logging.getLogger(__name__)


def get_frozen_ranks(
    cohort: DataFrame, ranks: DataFrame, settings: Settings
) -> DataFrame:
    """Return each cohort user's scaled rank in their judge week, or 0 if ``ranks`` has no row for that exact week."""
    scaled_ranks = ranks.select(*NODE_KEY, col("scaled").alias("pagerank"))
    cohort_ranks = with_judge_week(cohort, settings).join(
        scaled_ranks, NODE_KEY, "left"
    )
    return cohort_ranks.select(
        "tag", "user_id", "judge_date", coalesce_zero("pagerank")
    )


def collect_judge_weeks(cohort: DataFrame, settings: Settings) -> dict[str, set[int]]:
    """Collect, per tag, the complete weeks in which at least one user is judged."""
    judged_users = with_judge_week(cohort, settings).filter(
        is_complete_week("week", settings)
    )
    weeks_by_tag = defaultdict(set)
    for tag, week in judged_users.select(GRAPH_KEY).distinct().collect():
        weeks_by_tag[tag].add(week)
    return weeks_by_tag


class WeeklyGraphs:
    """The graphs defined by a materialized link table: one per tag and week, made of the links active in that week.

    ``weights`` is the materialized :func:`out_weights` of those links; if omitted, it is computed and persisted here.
    Graphs that do not converge are logged as a warning.
    """

    def __init__(
        self,
        links: DataFrame,
        settings: Settings,
        scratch: Scratch,
        weights: DataFrame | None = None,
    ):
        self.settings = settings
        self.scratch = scratch
        self._links = links
        self._weights = (
            scratch.keep(out_weights(links), "out_weights")
            if weights is None
            else weights
        )
        self._changes = defaultdict(list)
        for delta in compute_weekly_link_deltas(self._weights).collect():
            self._changes[delta.tag].append(delta)

    @property
    def tags(self) -> list[str]:
        """The tags with at least one link."""
        return sorted(self._changes)

    def ranks(
        self,
        weeks: Iterable[int],
        *,
        start: DataFrame | None = None,
        carried: bool = False,
    ) -> DataFrame:
        """Run :meth:`solve` on the same ``weeks`` for every tag."""
        return self.solve(
            dict.fromkeys(self.tags, list(weeks)), start=start, carried=carried
        )

    def standings(self, cohort: DataFrame, carried: bool = False) -> DataFrame:
        """Return :func:`get_frozen_ranks` for a cohort, solving only the graphs it needs. Scans it multiple times."""
        judge_weeks = collect_judge_weeks(cohort, self.settings)
        required_weeks = (
            {tag: range(max(weeks) + 1) for tag, weeks in judge_weeks.items()}
            if carried
            else judge_weeks
        )
        ranks = self.solve(
            required_weeks,
            carried=carried,
            wanted=with_judge_week(cohort, self.settings),
        )
        return get_frozen_ranks(cohort, ranks, self.settings)

    def solve(
        self,
        weeks_by_tag: Mapping[str, Iterable[int]],
        *,
        start: DataFrame | None = None,
        carried: bool = False,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Compute PageRank for the graphs in ``weeks_by_tag`` and return it as a materialized table.

        The result has one row per ``(tag, week, user_id)`` with ``pagerank``, ``scaled`` (multiplied by the node
        count, so that the mean is 1), the node's ``start_value``, whether it ``is_new`` (had no previous rank),
        and its graph's ``rounds`` and ``converged``.

        Args:
            start: Ranks ``(tag, user_id, pagerank)`` from an earlier graph, used as a warm start.
            carried: If false, iterate until every node has converged. If true, stop as soon as the mean change is
                small. Each week then warm-starts from the previous one, and keeps those ranks if it does not converge.
            wanted: The ``(tag, week, user_id)`` keys that will be looked up. Every graph is still solved in full, but
                rows for other nodes may be omitted, except in each tag's last week.
        """
        model = self.settings.pagerank
        spark = self.scratch.spark
        rule = MeanChangeRule(model) if carried else FixedPointRule(model)
        graphs_by_tag = {
            tag: self._graphs(tag, weeks_by_tag.get(tag, ())) for tag in self.tags
        }
        packable = select_packable_graphs(chain(*graphs_by_tag.values()), model)
        reader, paths, unconverged = spark.read.schema(RANKS.ddl), [], []
        previous_ranks = reader.parquet() if start is None else start
        for chunk in build_chunks(
            graphs_by_tag, lambda graphs: self._parts(graphs, packable, carried)
        ):
            first_path_idx = len(paths)
            if packed_graphs := [graph for graph in chunk if graph in packable]:
                paths.append(self.scratch.folder("ranks"))
                unconverged += solve_packed(
                    packed_graphs, rule, self._links, previous_ranks, paths[-1], wanted
                )
            if distributed_graphs := [
                graph for graph in chunk if graph not in packable
            ]:
                paths.append(self.scratch.folder("ranks"))
                unconverged += Chunk(spark, distributed_graphs, rule).solve(
                    self._links, self._weights, previous_ranks, paths[-1]
                )
            last_weeks = {graph.tag: graph.week for graph in chunk}
            previous_ranks = reader.parquet(*paths[first_path_idx:]).filter(
                col("week") == lookup_by_tag(last_weeks)
            )
        if unconverged:
            graph_labels = ", ".join(
                f"{graph.tag} in week {graph.week}" for graph in sorted(unconverged)
            )
            log.warning(
                "PageRank did not settle within %d rounds for %s",
                model.max_rounds,
                graph_labels,
            )
        return reader.parquet(*paths)

    def _parts(
        self, graphs: Iterable[Graph], packable: Collection[Graph], carried: bool
    ) -> Iterator[list[Graph]]:
        """Split a tag's graphs into one batch per chunk. Carried ``packable`` weeks run sequentially in one task."""
        model = self.settings.pagerank
        if not carried:
            yield from split_by_link_count(graphs, model.chunk_links)
            return
        for is_packable, group in groupby(graphs, lambda graph: graph in packable):
            if is_packable:
                yield from split_into_runs(group, model.packed_links, model.chunk_links)
            else:
                # Carried weeks in the same chunk are solved repeatedly, which only pays off for very short iterations.
                yield from split_by_link_count(
                    group, min(model.task_links, model.chunk_links)
                )

    def _graphs(self, tag: str, weeks: Iterable[int]) -> list[Graph]:
        """Return the tag's graphs in week order, skipping ``weeks`` with no active links."""
        graphs = []
        for week in sorted(set(weeks)):
            deltas_to_date = [
                delta for delta in self._changes[tag] if delta.week <= week
            ]
            if links := sum(delta.links for delta in deltas_to_date):
                has_relays = sum(delta.relayed for delta in deltas_to_date) > 0
                graphs.append(
                    Graph(
                        tag,
                        week,
                        links,
                        has_relays,
                        sum(delta.begun for delta in deltas_to_date),
                    )
                )
        return graphs

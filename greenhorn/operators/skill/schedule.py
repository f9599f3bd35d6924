"""Build matches from contests and split each tag's matches into time slices for parallel processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from greenhorn.operators.contests import filter_complete_weeks, per_tag
from greenhorn.operators.ordering import with_prefix_sum
from greenhorn.settings import Settings, SkillSettings
from greenhorn.sources.schemas import Table
from greenhorn.sources.scratch import Scratch

MATCHES = Table(
    "matches",
    "tag string, creation_date timestamp_ntz, id bigint, turn int, players array<bigint>, ranks array<bigint>, "
    "week bigint",
)
MATCH_ORDER = ["creation_date", "id", "turn"]
# A history with this many entries fits in one slice. A history n times as long gets sqrt(n) slices.
SINGLE_SLICE_ENTRIES = 500
# Each extra slice adds an iteration, up to about 15, so a tag exceeds this count only if a slice would not fit in a task.
FEW_SLICES = 4


def build_matches(contests: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per tag and match in complete weeks, with ``players`` ordered best first and their ``ranks``.

    ``turn`` is 0 for the duel between the accepted answerer and the asker, and 1 for the match among all entries.
    """
    has_duel = array_contains("rank_id", col("accept_id"))
    has_multiple_entries = size("rank") > 1
    duel = struct(
        lit(0),
        array("accept_id", "asker_id").alias("rank_id"),
        expr("array(1L, 2L) AS rank"),
    )
    matches = array_compact(
        array(
            when(has_duel, duel),
            when(has_multiple_entries, struct(lit(1), "rank_id", "rank")),
        )
    )
    tag_contests = per_tag(filter_complete_weeks(contests, settings))
    return tag_contests.select(
        "tag",
        "creation_date",
        "id",
        inline(matches).alias("turn", "players", "ranks"),
        "week",
    )


def assign_slices(
    matches: DataFrame, model: SkillSettings, scratch: Scratch
) -> DataFrame:
    """Add a ``slice`` column by bucketing each match's starting entry offset into equal-sized ranges per tag.

    The slice count grows with the square root of the history length, up to ``FEW_SLICES``. After that only the slice
    size grows, which keeps the number of replays per match constant, until slices reach ``slice_entries``.
    """
    with_counts = matches.withColumn("entries", size("ranks"))
    slice_size_expr = f"least(ceil(greatest(sqrt({SINGLE_SLICE_ENTRIES} * total), total / {FEW_SLICES})), {model.slice_entries})"
    with_offsets = with_prefix_sum(
        with_counts, ["tag"], MATCH_ORDER, "entries", scratch
    )
    return with_offsets.selectExpr(
        *MATCHES.columns, f"before div {slice_size_expr} AS slice"
    )

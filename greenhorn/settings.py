"""Run configuration. All cutoffs are derived from an explicit run date, never from the system clock."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from statistics import NormalDist

# Settings that only control how work is partitioned. Changing them does not invalidate stored results.
PARTITIONING_FIELDS = (
    "crowd_entries",
    "task_links",
    "packed_links",
    "chunk_links",
    "slice_entries",
    "save_entries",
)


@dataclass(frozen=True)
class PageRankSettings:
    """PageRank parameters, convergence criteria and partitioning limits.

    Attributes:
        damping: Probability of following an edge rather than jumping to a random node.
        max_rounds: Maximum iterations before a graph is reported as not converged.
        tolerance: Ranks have converged when every node's relative change is below this value.
        loose_tolerance: Warm-start ranks are accepted when their mean absolute change is below this value.
        crowd_entries: Entry count above which a contest uses relay nodes instead of pairwise edges.
        task_links: Maximum links per task per iteration when a graph is distributed across tasks.
        packed_links: Maximum links that one task holds as arrays. Larger graphs are always distributed.
        chunk_links: Total links in a batch of a tag's weekly graphs that are solved together.
    """

    damping: float = 0.85
    max_rounds: int = 200
    tolerance: float = 1e-8
    loose_tolerance: float = 1e-6
    crowd_entries: int = 64
    task_links: int = 2_000_000
    packed_links: int = 5_000_000
    chunk_links: int = 100_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.max_rounds < 1:
            raise ValueError(
                "damping must be at least 0 and below 1, and max_rounds at least 1"
            )


@dataclass(frozen=True)
class SkillSettings:
    """TrueSkill model parameters and partitioning limits for the match replay.

    Attributes:
        mu: Prior mean of a new answerer's skill.
        sigma: Prior standard deviation of a new answerer's skill.
        beta: Standard deviation of a single performance around the skill.
        tau: Standard deviation of the skill drift applied before each match.
        draw_probability: Probability of a draw between two equally skilled players.
        unrated_mu: Mean skill of an asker who never answers in the tag.
        unrated_sigma: Standard deviation of that asker's skill.
        slice_entries: Maximum entries per time slice. Smaller slices increase parallelism but need more passes.
        tolerance: Slices have converged when every rating passed between them changes by less than this value.
        max_sweeps: Maximum sweeps before a match is reported as not converged.
        save_entries: Number of contest entries after which the skill step checkpoints at the end of a week.
    """

    mu: float = 25.0
    sigma: float = 25.0 / 3
    beta: float = 25.0 / 6
    tau: float = 25.0 / 300
    draw_probability: float = 0.2
    unrated_mu: float = 8.3333
    unrated_sigma: float = 2.7778
    slice_entries: int = 1_000_000
    tolerance: float = 1e-4
    max_sweeps: int = 1000
    save_entries: int = 5_000_000

    @property
    def draw_margin(self) -> float:
        """The performance difference below which a match is a draw."""
        return (
            NormalDist().inv_cdf((self.draw_probability + 1) / 2)
            * math.sqrt(2)
            * self.beta
        )


@dataclass(frozen=True)
class Settings:
    """Pipeline settings: observation windows, tag selection and labeling thresholds.

    Attributes:
        run_date: The date for which the tables are built.
        period_days: Length of the feature window, in days after signup.
        horizon_days: Length of the label window, in days after signup.
        refresh_lag_days: Days by which the raw tables may lag behind the run date.
        origin: First day of week 0.
        top_k: Number of most used tags for which labels and features are built.
        min_tag_count: Catalogue count that a tag must exceed to be related to a top tag.
        min_similarity: Fraction of shared questions that a tag pair must exceed to be stored.
        related_similarity: Weight that a stored pair must exceed for a question to count as related.
        min_answers: Minimum early answers in a tag for a user to be included in the training table.
        expert_threshold: Net votes required within the horizon to label a user an expert in a tag.
        grace_hours: Hours after the end of a week during which a stream still accepts its late contests.
    """

    run_date: date
    period_days: int = 120
    horizon_days: int = 600
    refresh_lag_days: int = 30
    origin: date = date(2008, 7, 31)
    top_k: int = 10
    min_tag_count: int = 10_000
    min_similarity: float = 0.2
    related_similarity: float = 0.4
    min_answers: int = 3
    expert_threshold: int = 100
    grace_hours: int = 24
    pagerank: PageRankSettings = PageRankSettings()
    skill: SkillSettings = SkillSettings()

    def __post_init__(self) -> None:
        if not 0 <= self.period_days <= self.horizon_days:
            raise ValueError("period_days must lie between 0 and horizon_days")

    @property
    def fingerprint(self) -> str:
        """The settings that affect results, serialized as JSON to be stored alongside them."""
        relevant = asdict(
            self,
            dict_factory=lambda pairs: {
                k: v for k, v in pairs if k not in PARTITIONING_FIELDS
            },
        )
        return json.dumps(relevant, default=str)

    @property
    def signup_cutoff(self) -> date:
        """Users who signed up by the start of this day have been observed for the whole horizon."""
        return self.run_date - timedelta(self.horizon_days + self.refresh_lag_days)

    @property
    def activity_cutoff(self) -> date:
        """Questions and answers are included in contests up to the start of this day."""
        return self.signup_cutoff + timedelta(self.period_days)

    @property
    def label_votes_cutoff(self) -> date:
        """Votes after the start of this day are excluded from labels."""
        return self.signup_cutoff + timedelta(self.horizon_days + 1)

    @property
    def contest_votes_cutoff(self) -> date:
        """Votes after the start of this day are excluded from contest rankings."""
        return self.activity_cutoff + timedelta(self.period_days + 1)

    @property
    def weeks(self) -> range:
        """The indices of the weeks that end on or before the activity cutoff."""
        return range(((self.activity_cutoff - self.origin).days + 1) // 7)

    @property
    def last_week(self) -> int:
        """The index of the last complete week, or -1 if there is none."""
        return len(self.weeks) - 1

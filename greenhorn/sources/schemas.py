"""Schemas of the raw tables and of the derived tables passed between pipeline steps."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr


class TableError(Exception):
    """Raised when a table is missing, is stale, or does not match its definition."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, primary key and partitioning.

    Attributes:
        name: Name of the table's file or directory.
        ddl: The schema, as a DDL string of comma-separated name and type pairs.
        key: Primary key columns.
        divided_by: ``"tag"`` or ``"date"`` if the table is partitioned by tag or by date.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    divided_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    def only(self, *columns: str) -> Table:
        """Return a table definition with the same name and only the given columns."""
        return Table(
            self.name, ", ".join(f"{name} {self.types[name]}" for name in columns)
        )

    def check_types(self, df: DataFrame) -> None:
        """Raise if a declared column is missing or has the wrong type. Extra columns are ignored."""
        actual = dict(df.dtypes)
        errors = [
            (
                f"column {name} is {actual[name]}, not {expected}"
                if name in actual
                else f"column {name} is missing"
            )
            for name, expected in self.types.items()
            if actual.get(name) != expected
        ]
        if errors:
            raise TableError(f"table {self.name}: {'; '.join(errors)}")

    def check_rows(self, df: DataFrame, nullable: tuple[str, ...] = ()) -> None:
        """Raise on duplicate keys, or on nulls in any column not listed in ``nullable``."""
        required = [name for name in self.columns if name not in nullable]
        not_null = " AND ".join(f"{name} IS NOT NULL" for name in required)
        key_stats = df.groupBy(*self.key).agg(
            count("*").alias("copies"), expr(f"every({not_null}) AS complete")
        )
        for *key, row_count, _ in key_stats.filter("copies > 1 OR NOT complete").take(
            1
        ):
            error = f"comes {row_count} times" if row_count > 1 else "holds a null"
            raise TableError(
                f"table {self.name}: the row {dict(zip(self.key, key))} {error}"
            )


USERS = Table("site_users", "id bigint, creation_date timestamp_ntz")
QUESTIONS = Table(
    "posts_questions",
    "id bigint, owner_user_id bigint, creation_date timestamp_ntz, tags string, "
    "community_owned_date timestamp_ntz, answer_count bigint, comment_count bigint, "
    "accepted_answer_id bigint",
)
ANSWERS = Table(
    "posts_answers",
    "id bigint, parent_id bigint, owner_user_id bigint, creation_date timestamp_ntz, "
    "community_owned_date timestamp_ntz, body string",
)
VOTES = Table(
    "post_votes", "post_id bigint, vote_type_id bigint, creation_date timestamp_ntz"
)
COMMENTS = Table("post_comments", "user_id bigint, creation_date timestamp_ntz")
CATALOGUE = Table("site_tags", "tag_name string, count bigint")
RAW_TABLES = (USERS, QUESTIONS, ANSWERS, VOTES, COMMENTS, CATALOGUE)
# A log of question arrival times. Only required for the late contests report.
ARRIVALS = Table("question_arrivals", "question_id bigint, arrival_date timestamp_ntz")

ANSWER_SCORES = Table(
    "answer_scores", "id bigint, span bigint, score bigint, acception bigint", ("id",)
)
EXPERT_SCORES = Table(
    "expert_scores",
    "owner_user_id bigint, tag string, creation_date timestamp_ntz, score600 bigint",
    ("owner_user_id", "tag"),
)
CONTENT_QUALITY = Table(
    "content_quality",
    "id bigint, entropy double, word_cnt bigint, body_len bigint",
    ("id",),
)
TAG_SIMILARITY = Table(
    "tag_similarity",
    "source string, target string, weight double",
    ("source", "target"),
)
QUESTION_CONTESTS = Table(
    "question_contests",
    "id bigint, creation_date timestamp_ntz, tags array<string>, rank_id array<bigint>, "
    "rank array<bigint>, asker_id bigint, accept_id bigint",
    ("id",),
    divided_by="date",
)
ARRIVING_CONTESTS = Table(
    "arriving_contests", f"{QUESTION_CONTESTS.ddl}, arrival_date timestamp_ntz"
)
CONTEST_EDGES = Table(
    "contest_edges",
    "tag string, week bigint, src bigint, tar bigint, weight bigint",
    ("tag", "week", "src", "tar"),
)
JUDGE_COHORT = Table(
    "judge_cohort",
    "tag string, user_id bigint, judge_date date, run_date date",
    ("tag", "user_id"),
    divided_by="tag",
)
PAGERANK_FEATURE = Table(
    "pagerank_feature",
    "tag string, user_id bigint, judge_date date, pagerank double",
    ("tag", "user_id"),
    divided_by="tag",
)
# Stored schema. Individual tags can be recomputed later, so each row records the run date that produced it.
DATED_PAGERANK = replace(PAGERANK_FEATURE, ddl=f"{PAGERANK_FEATURE.ddl}, run_date date")
SKILL_FEATURE = Table(
    "skill_feature",
    "tag string, user_id bigint, judge_date date, ts double, mu double, sigma double",
    ("tag", "user_id"),
    divided_by="tag",
)
EXPERT_DATASET = Table(
    "expert_dataset",
    "tag string, id bigint, expert_score bigint, cnt_a bigint, "
    "avg_a_score double, max_a_score bigint, sum_a_score bigint, med_a_score bigint, "
    "avg_a_span double, max_a_span bigint, sum_a_span bigint, med_a_span bigint, "
    "cnt_t double, sum_t_score double, max_t_score double, sum_t_span double, max_t_span double, "
    "avg_a_entro double, max_a_entro double, sum_a_entro double, med_a_entro double, "
    "avg_a_cnt double, max_a_cnt bigint, sum_a_cnt bigint, med_a_cnt bigint, "
    "avg_a_len double, max_a_len bigint, sum_a_len bigint, med_a_len bigint, "
    "cnt_q double, sum_q_span double, max_q_span double, "
    "cnt_c double, sum_c_span double, max_c_span double, "
    "val_u_pgr double, val_u_trs double",
    ("tag", "id"),
    divided_by="tag",
)

"""Test data builders for small Q&A sites. All users, posts and votes are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from greenhorn.sources import schemas

BASE_TIMESTAMP = datetime(2008, 7, 31)
ACCEPT, UP, DOWN, BOOKMARK = 1, 2, 3, 5
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Tags that differ only in characters often lost in directory names and pattern matching.
EDGE_CASE_TAGS = [
    "c",
    "c#",
    "c++",
    "C",
    ".net",
    "a/b=c",
    "100%",
    "naïve",
    "it's",
    "007",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "<pre><code>x = 1</code></pre>",
    "<P>UPPER <B>case</B></P>",
    "tab\there and\r\nreturn\r",
    "<a href='x'>never closed <code>either",
    "café İstanbul ΟΔΟΣ Kelvin 🙂 &amp; ok",
    "<blockquote>one <a>two</a> three</blockquote><br><hr>four",
]


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after the start of week 0."""
    return BASE_TIMESTAMP + timedelta(offset)


class SiteBuilder:
    """Accumulate rows for the raw tables. Methods that add a user or post return its ID."""

    def __init__(self, **tag_counts: int):
        self.rows = {table: [] for table in (*schemas.RAW_TABLES, schemas.ARRIVALS)}
        self.rows[schemas.CATALOGUE] += tag_counts.items()
        self._user_ids = count(1)
        self._post_ids = count(2**32, 30_011)

    def user(self, signup: datetime = BASE_TIMESTAMP) -> int:
        return self._add(schemas.USERS, next(self._user_ids), signup)

    def question(
        self,
        tags,
        asked=BASE_TIMESTAMP,
        asker=None,
        *,
        community=False,
        answers=1,
        comments=0,
    ) -> int:
        row = asker, asked, tags, asked if community else None, answers, comments, None
        return self._add(schemas.QUESTIONS, next(self._post_ids), *row)

    def answer(
        self,
        question_id,
        author_id,
        posted=BASE_TIMESTAMP,
        body="<p>text</p>",
        *,
        community=False,
    ) -> int:
        row = question_id, author_id, posted, posted if community else None, body
        return self._add(schemas.ANSWERS, next(self._post_ids), *row)

    def accept(self, question_id: int, answer_id: int) -> None:
        next(row for row in self.rows[schemas.QUESTIONS] if row[0] == question_id)[
            -1
        ] = answer_id

    def vote(
        self, post_id: int, timestamp: datetime, vote_type: int = UP, times: int = 1
    ) -> None:
        self.rows[schemas.VOTES] += [(post_id, vote_type, timestamp)] * times

    def comment(self, author_id: int | None, timestamp: datetime) -> None:
        self._add(schemas.COMMENTS, author_id, timestamp)

    def deliver(self, question_id: int, timestamp: datetime) -> None:
        self._add(schemas.ARRIVALS, question_id, timestamp)

    def table(self, table: schemas.Table) -> pa.Table:
        schema = pa.schema(
            [(name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
        )
        return pa.Table.from_pylist(
            [dict(zip(table.columns, row)) for row in self.rows[table]], schema
        )

    def write(self, output_dir: Path) -> str:
        for table in self.rows:
            pq.write_table(
                self.table(table),
                output_dir / f"{table.name}.parquet",
                row_group_size=2000,
            )
        return str(output_dir)

    def _add(self, table: schemas.Table, *row) -> int:
        self.rows[table].append(list(row))
        return row[0]


def generate_random_site(
    seed: int, users: int = 60, questions: int = 400
) -> SiteBuilder:
    """Generate a site with skewed user and question keys, missing data, duplicates and inconsistent timestamps."""
    rng = random.Random(seed)
    tag_counts = {tag: 90_000 - 1_000 * i for i, tag in enumerate(EDGE_CASE_TAGS)}
    site = SiteBuilder(
        **tag_counts, tied=tag_counts["007"], companion=20_000, rare=10_000, unused=0
    )
    signups = [
        day(rng.choice([rng.uniform(-20, 300), rng.randrange(260)]))
        for _ in range(users)
    ]
    signups[:4] = day(1.5), day(-200), day(254), day(254.001)
    signup_by_user = {site.user(signup): signup for signup in signups}

    def sample_user_id(timestamp: datetime) -> int | None:
        recent_users = [
            user
            for user, signup in signup_by_user.items()
            if -2 <= (timestamp - signup).days <= 150
        ]
        return rng.choice(
            rng.choices(
                [recent_users or [1], [1], list(signup_by_user), [None, 10**6]],
                [14, 3, 2, 1],
            )[0]
        )

    def generate_tag_string() -> str | None:
        tags = rng.choices(
            EDGE_CASE_TAGS, [30, 12, 8, 4, 2, 2, 2, 1, 1, 0], k=rng.randint(1, 2)
        )
        tags += ["companion"] * (rng.random() < (0.5 if "c#" in tags else 0.1))
        joined = "|".join(tags)
        edge_cases = [
            None,
            "",
            f"{joined}|",
            f" {joined}",
            f"{joined}||{joined}",
            "companion",
            "tied|rare|unlisted",
        ]
        return rng.choice(edge_cases) if rng.random() < 0.15 else joined

    def generate_body() -> str | None:
        text = " ".join(
            rng.choices(
                ["ka", "lo", "mi", "nu", "pe,", "x2", "Ra."], k=rng.randint(1, 20)
            )
        )
        return rng.choice(EDGE_CASE_BODIES) if rng.random() < 0.2 else f"<p>{text}</p>"

    def add_answer(question_id: int, asked: datetime) -> int:
        posted = asked + timedelta(rng.choice([-0.2, 0.1, 0.1, 0.3, 0.3, 1.5, 9, 200]))
        author_id = sample_user_id(posted)
        answer_id = site.answer(
            question_id,
            author_id,
            posted,
            generate_body(),
            community=rng.random() < 0.04,
        )
        for _ in range(
            rng.choice([0, 0, 1, 2, 4, 8]) * (1 + 3 * ((author_id or 0) % 4 == 1))
        ):
            voted_at = day(
                (posted - BASE_TIMESTAMP).days
                + rng.choice([-30, -1, 0, 0, 0, 1, 2, 7, 120, 121, 500])
            )
            site.vote(
                answer_id,
                voted_at,
                rng.choices([UP, DOWN, ACCEPT, BOOKMARK], [16, 2, 1, 1])[0],
            )
        return answer_id

    all_answer_ids = [add_answer(-1, BASE_TIMESTAMP)]
    for i in range(questions):
        asked = day(
            rng.choice(
                [rng.uniform(-10, 420), rng.randrange(0, 400, 7), rng.uniform(0, 200)]
            )
        )
        n_answers = rng.choice([0, 1, 1, 2, 2, 3, 4, 6]) if i else 40
        counters = {
            "answers": rng.choice([n_answers] * 12 + [0, None]),
            "comments": rng.choice([0, 2, None]),
        }
        question_id = site.question(
            generate_tag_string(),
            asked,
            sample_user_id(asked),
            community=i % 31 == 5,
            **counters,
        )
        answer_ids = [add_answer(question_id, asked) for _ in range(n_answers)]
        all_answer_ids += answer_ids
        if rng.random() < 0.7:
            site.accept(
                question_id,
                rng.choice(answer_ids * 5 + [-2, rng.choice(all_answer_ids)]),
            )
        site.vote(rng.choice([question_id, -3]), asked)
        for author_id in [sample_user_id(asked)] * rng.randint(0, 2):
            site.comment(author_id, asked)
    site.vote(all_answer_ids[50], day(100), times=3000)
    return site


def create_contests_df(spark: SparkSession, *contests: dict) -> DataFrame:
    """Create a contests DataFrame. Only ``rank_id`` is required; the default is no ties and no accepted answer."""

    def build_row(
        question_id,
        rank_id,
        rank=None,
        asked=BASE_TIMESTAMP,
        tags=("t",),
        asker_id=0,
        accept_id=None,
    ) -> tuple:
        return (
            question_id,
            asked,
            list(tags),
            rank_id,
            rank or list(range(1, len(rank_id) + 1)),
            asker_id,
            accept_id,
        )

    rows = [
        build_row(question_id, **contest)
        for question_id, contest in enumerate(contests)
    ]
    return spark.createDataFrame(rows, schemas.QUESTION_CONTESTS.ddl).coalesce(1)

"""Expected query results for a directory of raw tables, computed from SQL where available or else by brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache, cached_property
from math import sqrt
from statistics import NormalDist

import duckdb
import pyarrow as pa

from greenhorn.queries import sql
from greenhorn.sources.schemas import RAW_TABLES
from tests import brute_force
from tests.brute_force import BETA, PRIOR, UNRATED

ORIGIN = date(2008, 7, 31)


def _table(columns: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def _correlation_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


class ExpectedResults:
    """Expected results for the default run date, or for 30 days before it if ``earlier`` is set."""

    def __init__(self, folder: str, earlier: bool = False):
        self.folder = folder
        self.last_week = 48 if earlier else 52
        self._cutoffs = (
            {"2009-04-11": "2009-03-12", "2009-08-09": "2009-07-10"} if earlier else {}
        )
        self._database = duckdb.connect()
        for table in RAW_TABLES:
            self._database.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        self.table = cache(self._compute)

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def _compute(self, name: str) -> pa.Table:
        if name not in sql.names():
            return getattr(self, name)()
        statement = sql.build_statement(name)
        for default_cutoff, earlier_cutoff in self._cutoffs.items():
            statement = statement.replace(default_cutoff, earlier_cutoff)
        return self._select(statement)

    def _select(self, statement: str, **views: pa.Table) -> pa.Table:
        for name, table in views.items():
            self._database.register(name, table)
        return self._database.sql(statement).to_arrow_table()

    @cached_property
    def _graphs(self) -> dict[tuple[str, int], Counter]:
        graphs = defaultdict(Counter)
        for edge in self.rows("contest_edges"):
            for week in range(edge["week"], self.last_week + 1):
                graphs[edge["tag"], week][edge["src"], edge["tar"]] += edge["weight"]
        return dict(sorted(graphs.items()))

    @cached_property
    def _ranks(self) -> dict[tuple[str, int], dict[int, float]]:
        return {
            graph_key: brute_force.pagerank(edges)
            for graph_key, edges in self._graphs.items()
        }

    def _frozen(self, ranks_by_graph: dict) -> pa.Table:
        def build_row(tag: str, user_id: int, judge_date: date) -> tuple:
            ranks = ranks_by_graph.get((tag, (judge_date - ORIGIN).days // 7), {})
            return tag, user_id, judge_date, ranks.get(user_id, 0.0) * len(ranks)

        cohort = self._select(
            "SELECT tag, owner_user_id AS user_id, creation_date::DATE + 120 AS judge_date FROM labels",
            labels=self.table("expert_scores"),
        )
        return _table(
            "tag user_id judge_date pagerank",
            (build_row(**user) for user in cohort.to_pylist()),
        )

    def pagerank_history(self) -> pa.Table:
        rows = (
            (*graph_key, user, rank, rank * len(ranks))
            for graph_key, ranks in self._ranks.items()
            for user, rank in ranks.items()
        )
        return _table("tag week user_id pagerank scaled", rows)

    def pagerank_latest(self) -> pa.Table:
        return self._select(
            "SELECT * EXCLUDE (week) FROM h WHERE week = 52",
            h=self.table("pagerank_history"),
        )

    def pagerank_feature(self) -> pa.Table:
        return self._frozen(self._ranks)

    stream_pagerank = pagerank_feature

    def pagerank_tag_rerun(self) -> pa.Table:
        return self._select(
            """SELECT *, DATE '2011-01-01' AS run_date FROM n SEMI JOIN first USING (tag)
               UNION ALL SELECT *, DATE '2010-12-02' FROM o ANTI JOIN first USING (tag)""",
            n=self.table("pagerank_feature"),
            o=ExpectedResults(self.folder, earlier=True).table("pagerank_feature"),
            first=self._select(
                "SELECT tag_name AS tag FROM site_tags ORDER BY count DESC, tag_name LIMIT 1"
            ),
        )

    def point_in_time_standings(self) -> pa.Table:
        @cache
        def get_edges_as_of(week: int) -> list[dict]:
            snapshot = ExpectedResults(self.folder)
            for name in ("posts_questions", "posts_answers", "post_votes"):
                query = f"FROM '{self.folder}/{name}.parquet' WHERE creation_date < '{ORIGIN + timedelta(weeks=week + 1)}'"
                snapshot._database.execute(f"CREATE OR REPLACE VIEW {name} AS {query}")
            return snapshot.rows("contest_edges") if 0 <= week <= self.last_week else []

        def build_row(tag: str, user_id: int, judge_date: date, **_) -> tuple:
            edges = [
                edge
                for edge in get_edges_as_of((judge_date - ORIGIN).days // 7)
                if edge["tag"] == tag
            ]
            graph = sum(
                (
                    Counter({(edge["src"], edge["tar"]): edge["weight"]})
                    for edge in edges
                ),
                Counter(),
            )
            ranks = brute_force.pagerank(graph) if graph else {}
            wins, losses = (
                sum(edge["weight"] for edge in edges if edge[end] == user_id)
                for end in ("tar", "src")
            )
            return (
                tag,
                user_id,
                judge_date,
                wins,
                losses,
                ranks.get(user_id, 0.0) * len(ranks),
            )

        users = self.rows("pagerank_feature")
        return _table(
            "tag user_id judge_date wins losses pagerank",
            (build_row(**user) for user in users),
        )

    def pagerank_weekly_replay(self) -> pa.Table:
        ranks = {}
        for (tag, week), edges in self._graphs.items():
            _, ranks[tag, week], _ = brute_force.loose_pagerank(
                edges, ranks.get((tag, week - 1), {})
            )
        return self._frozen(ranks)

    def pagerank_replay_drift(self) -> pa.Table:
        return self._select(
            """SELECT tag, count(*) AS ranked_users, avg(gap) AS mean_gap, max(gap) AS max_gap,
                      max(gap / pagerank) AS max_relative_gap
               FROM (SELECT tag, s.pagerank, abs(s.pagerank - c.pagerank) AS gap FROM s JOIN c USING (tag, user_id))
               WHERE pagerank > 0 GROUP BY tag""",
            s=self.table("pagerank_feature"),
            c=self.table("pagerank_weekly_replay"),
        )

    def pagerank_warm_start(self) -> pa.Table:
        rows = []
        for tag in {tag for tag, _ in self._graphs}:
            warm_start = self._ranks.get((tag, 48), {})
            initial, ranks, iterations = brute_force.loose_pagerank(
                self._graphs[tag, 52], warm_start
            )
            rows += [
                (
                    tag,
                    user,
                    user not in warm_start,
                    initial[user],
                    ranks[user],
                    iterations,
                    True,
                )
                for user in initial
            ]
        return _table("tag user_id is_new start_value pagerank rounds converged", rows)

    @cached_property
    def _history(self) -> dict[tuple[str, int, int], tuple[float, float]]:
        return brute_force.rating_history(self.rows("tagged_contests"), self.last_week)

    def _rating_before(self, tag: str, user: int, week: int) -> tuple[float, float]:
        past_ratings = (
            self._history.get((tag, user, past_week))
            for past_week in reversed(range(week))
        )
        return next(filter(None, past_ratings), PRIOR)

    def rating_history(self) -> pa.Table:
        return _table(
            "tag user_id week mu sigma",
            (key + rating for key, rating in self._history.items()),
        )

    def stream_ratings(self) -> pa.Table:
        return self._select(
            "SELECT *, mu - 3 * sigma AS ts FROM h", h=self.table("rating_history")
        )

    def skill_feature(self, last_week: int | None = None) -> pa.Table:
        last_week = last_week or self.last_week

        def build_row(tag: str, user_id: int, judge_date: date | None, **_) -> tuple:
            week = (judge_date - ORIGIN).days // 7 if judge_date else -1
            mu, sigma = (
                self._rating_before(tag, user_id, week + 1)
                if week <= last_week
                else PRIOR
            )
            return (
                tag,
                user_id,
                judge_date,
                mu - 3 * sigma,
                *self._rating_before(tag, user_id, last_week + 1),
            )

        return _table(
            "tag user_id judge_date ts mu sigma",
            (build_row(**user) for user in self.rows("rating_roster")),
        )

    def skill_step_resume(self) -> pa.Table:
        return self._select(
            "SELECT 30::BIGINT AS saved_week, * FROM stopped UNION ALL SELECT 52, * FROM finished",
            stopped=self.skill_feature(last_week=30),
            finished=self.table("skill_feature"),
        )

    def rating_state_resume(self) -> pa.Table:
        return self._select(
            """SELECT tag, user_id, s.mu, s.sigma, max(week) AS last_week
               FROM s LEFT JOIN h USING (tag, user_id) GROUP BY ALL""",
            s=self.table("skill_feature"),
            h=self.table("rating_history"),
        )

    def rate_duels(self) -> pa.Table:
        def build_row(
            id: int,
            tag: str,
            week: int,
            winner_id: int,
            asker_id: int,
            asker_rated: bool,
        ) -> tuple:
            asker = self._rating_before(tag, asker_id, week) if asker_rated else UNRATED
            winner, asker = brute_force.rate_match(
                [self._rating_before(tag, winner_id, week), asker], [1, 2]
            )
            return id, tag, winner_id, asker_id, *winner, *asker

        columns = (
            "id tag winner_id asker_id winner_mu winner_sigma asker_mu asker_sigma"
        )
        return _table(
            columns, (build_row(**duel) for duel in self.rows("acceptance_matches"))
        )

    def rate_contests(self) -> pa.Table:
        rows = []
        for contest in self.rows("tagged_contests"):
            tag, week, users = contest["tag"], contest["week"], contest["rank_id"]
            if len(users) > 1 and 0 <= week <= self.last_week:
                new_ratings = brute_force.rate_match(
                    [self._rating_before(tag, user, week) for user in users],
                    contest["rank"],
                )
                rows += [
                    (contest["id"], tag, index, user, *new_ratings[index])
                    for index, user in enumerate(users)
                ]
        return _table("id tag entry_index user_id mu sigma", rows)

    def rating_forecast_accuracy(self) -> pa.Table:
        def build_row(tag: str, week: int, src: int, tar: int, weight: int) -> tuple:
            loser, winner = (
                self._rating_before(tag, user, week) for user in (src, tar)
            )
            performance_diff = NormalDist(
                loser[0] - winner[0], sqrt(2 * BETA**2 + loser[1] ** 2 + winner[1] ** 2)
            )
            return tag, week, weight, performance_diff.cdf(0)

        forecasts = (
            build_row(**edge)
            for edge in self.rows("contest_edges")
            if edge["src"] != edge["tar"]
        )
        return self._select(
            """SELECT tag, week, sum(weight)::BIGINT AS pairs, sum(weight * p) / pairs AS mean_probability,
                      sum(weight * (1 - p) ^ 2) / pairs AS brier
               FROM forecasts GROUP BY tag, week""",
            forecasts=_table("tag week weight p", forecasts),
        )

    def standing_agreement(self) -> pa.Table:
        is_expert_sql = "(score600 >= 100)::INT"
        return self._select(
            f"""SELECT p.tag, count(*) AS users, {_correlation_sql("pagerank", "ts")} AS corr_pgr_trs,
                       {_correlation_sql("pagerank", is_expert_sql)} AS corr_pgr_expert,
                       {_correlation_sql("ts", is_expert_sql)} AS corr_trs_expert
                FROM p JOIN s USING (tag, user_id, judge_date)
                JOIN labels ON labels.tag = p.tag AND owner_user_id = user_id
                WHERE judge_date BETWEEN '2008-07-31' AND '2009-08-05' GROUP BY p.tag""",
            p=self.table("pagerank_feature"),
            s=self.table("skill_feature"),
            labels=self.table("expert_scores"),
        )

    def expert_dataset(self) -> pa.Table:
        return self._select(
            """SELECT a.* EXCLUDE (cnt_q, sum_q_span, max_q_span, cnt_c, sum_c_span, max_c_span),
                      coalesce(COLUMNS('^(cnt_[qc]|..._[qc]_span)$'), 0)::DOUBLE,
                      coalesce(pagerank, 0) AS val_u_pgr, coalesce(ts, 0) AS val_u_trs
               FROM a LEFT JOIN p ON p.tag = a.tag AND p.user_id = a.id
               LEFT JOIN s ON s.tag = a.tag AND s.user_id = a.id""",
            a=self.table("activity_features"),
            p=self.table("pagerank_feature"),
            s=self.table("skill_feature"),
        )

    def full_run_with_restart(self) -> pa.Table:
        return self._select(
            """SELECT tag, count(*) AS users, count(*) FILTER (expert_score >= 100) AS experts,
                      sum(expert_score)::BIGINT AS total_score, sum(cnt_a)::BIGINT AS total_answers,
                      avg(val_u_pgr) AS mean_pgr, avg(val_u_trs) AS mean_trs
               FROM dataset GROUP BY tag""",
            dataset=self.table("expert_dataset"),
        )

    def dataset_refresh(self) -> pa.Table:
        return self._select(
            """SELECT tag, id, n.expert_score, o.id IS NULL AS is_new,
                      o.val_u_pgr AS old_pgr, n.val_u_pgr, o.val_u_trs AS old_trs, n.val_u_trs
               FROM n LEFT JOIN o USING (tag, id)""",
            n=self.table("expert_dataset"),
            o=ExpectedResults(self.folder, earlier=True).table("expert_dataset"),
        )

    def feature_label_profile(self) -> pa.Table:
        return self._select(
            f"""SELECT tag, feature, avg(v) FILTER (expert_score >= 100) AS mean_expert,
                       avg(v) FILTER (expert_score < 100) AS mean_other,
                       {_correlation_sql("v", "(expert_score >= 100)::INT")} AS correlation
                FROM (UNPIVOT dataset ON COLUMNS(* EXCLUDE (tag, id, expert_score)) INTO NAME feature VALUE v)
                GROUP BY tag, feature""",
            dataset=self.table("expert_dataset"),
        )

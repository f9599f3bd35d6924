"""Command-line interface: build the training table, train models, run a streaming job, or run a query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from greenhorn import queries
from greenhorn.models import studies
from greenhorn.operators.features import with_expert_flag
from greenhorn.plans.run import STEPS, PipelineRun
from greenhorn.plans.tables import Tables
from greenhorn.session import build_session
from greenhorn.settings import Settings
from greenhorn.sources.schemas import EXPERT_DATASET, TableError
from greenhorn.streaming import posts, votes, weekly

log = logging.getLogger(__name__)

STREAMS = {
    "content_quality": posts.ContentQualityStream,
    "early_activity": posts.EarlyActivityStream,
    "tag_similarity": posts.TagSimilarityStream,
    "expert_scores": votes.ExpertScoresStream,
    "contest_scores": votes.ContestScoresStream,
    "question_contests": votes.QuestionContestsStream,
    "weekly_edges": weekly.WeeklyEdgesStream,
    "pagerank": weekly.PageRankStream,
    "ratings": weekly.RatingsStream,
    "timely_standings": weekly.GracePeriodStandingsStream,
}
ARG_PARSERS = {int: int, float: float, date: date.fromisoformat}
CONFIGURABLE_FIELDS = [
    field for field in fields(Settings) if type(field.default) in ARG_PARSERS
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Returns 0 on success and 1 if a table is missing or invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("greenhorn").setLevel(logging.INFO)
    try:
        options.command(options)
    except TableError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_pipeline(options: argparse.Namespace) -> None:
    """Build the training table from the raw tables, skipping completed steps."""
    run = PipelineRun(
        build_session(options.master),
        _settings(options),
        options.store,
        options.input,
        options.output,
    )
    if not run.resume(options.step or STEPS, options.force):
        log.info("nothing to do: everything asked for is up to date")


def _rerank(options: argparse.Namespace) -> None:
    """Recompute PageRank for one tag, leaving the standings of other tags unchanged."""
    PipelineRun(
        build_session(options.master), _settings(options), options.store
    ).pagerank(options.tag)


def _train(options: argparse.Namespace) -> None:
    """Train the classifier and regressor on an exported training table and save them with their metrics."""
    tables = _open_tables(options)
    dataset = PipelineRun(
        tables.spark, tables.settings, options.store, output_dir=options.output
    ).read(EXPERT_DATASET)
    labeled = with_expert_flag(dataset, tables.settings)
    examples = studies.split_by_signup(labeled, tables.corpus.users, options.test_from)
    examples = tables.scratch.keep(examples, "examples")
    studies.train_and_score_classifier(
        examples, f"{options.models}/classifier", tables.scratch
    )
    studies.train_and_score_regressor(examples, f"{options.models}/regression")


def _forecast(options: argparse.Namespace) -> None:
    """Write each recent user's probability of becoming an expert per tag, along with the fitted model."""
    studies.forecast_newcomers(_open_tables(options), options.output)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files under INBOX/<table name>, resuming from its last checkpoint."""
    job = STREAMS[options.name](_open_tables(options), options.state)
    streams = job.read_inbox(options.inbox)
    if options.every:
        job.start(*streams, processingTime=options.every).awaitTermination()
        return
    job.catch_up(*streams)
    if options.finish:
        job.finish(*streams)


def _query(options: argparse.Namespace) -> None:
    """Run a query and show its first rows, or write the full result to a new directory."""
    query = queries.get_entry_points()[options.name]
    available_kwargs = {"settings": _settings(options), "store_dir": options.store}
    kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in available_kwargs
    }
    result = query(build_session(options.master), options.input, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_queries(options: argparse.Namespace) -> None:
    """List the available queries and what they return."""
    for name, query in queries.get_entry_points().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(
        options.run_date,
        **{field.name: getattr(options, field.name) for field in CONFIGURABLE_FIELDS},
    )


def _open_tables(options: argparse.Namespace) -> Tables:
    return Tables.open(build_session(options.master), options.input, _settings(options))


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--run-date", type=date.fromisoformat, required=True, help="sets all cutoffs"
    )
    common_args.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    settings_group = common_args.add_argument_group(
        "settings", "described in greenhorn.Settings"
    )
    for field in CONFIGURABLE_FIELDS:
        flag = f"--{field.name.replace('_', '-')}"
        parse = ARG_PARSERS[type(field.default)]
        settings_group.add_argument(
            flag, type=parse, default=field.default, metavar=str(field.default)
        )

    parser = argparse.ArgumentParser(prog="greenhorn", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument("--input", required=True, help="folder of the raw tables")
    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument(
        "--store", required=True, help="folder of the derived tables and standings"
    )
    store_args.add_argument(
        "--output", help="folder of the training table; by default the store"
    )

    run = add_command("run", _run_pipeline, store_args, common_args)
    run.add_argument(
        "--input", help="folder of the raw tables, for the steps preprocess and export"
    )
    run.add_argument(
        "--step",
        action="append",
        choices=STEPS,
        help="run only this step; can be repeated",
    )
    run.add_argument(
        "--force",
        action="store_true",
        help="redo finished steps, as after new raw data",
    )

    rerank = add_command("rerank", _rerank, common_args)
    rerank.add_argument("tag", help="the tag, exactly as it is spelt")
    rerank.add_argument(
        "--store", required=True, help="folder of the derived tables and standings"
    )

    train = add_command("train", _train, input_args, store_args, common_args)
    train.add_argument(
        "--test-from",
        type=date.fromisoformat,
        required=True,
        help="first signup held out",
    )
    train.add_argument("--models", required=True, help="folder for the models")

    add_command("forecast", _forecast, input_args, common_args).add_argument(
        "--output", required=True, help="folder to write to"
    )

    stream = add_command("stream", _stream, input_args, common_args)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which new files arrive"
    )
    stream.add_argument(
        "--state", required=True, help="folder for this job's checkpoint and tables"
    )
    mode = stream.add_mutually_exclusive_group()
    mode.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '10 minutes'",
    )
    mode.add_argument(
        "--finish",
        action="store_true",
        help="all input is in: close the remaining weeks",
    )

    query = add_command("query", _query, input_args, common_args)
    query.add_argument(
        "name",
        choices=queries.get_entry_points(),
        metavar="NAME",
        help="see the command list",
    )
    query.add_argument(
        "--store", help="folder for what the query stores; by default scratch space"
    )
    query.add_argument("--output", help="new folder for the result")

    add_command("list", _list_queries)
    return parser

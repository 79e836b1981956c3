"""Command-line interface. Each job function becomes a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_type_hints

from pyspark.sql import SparkSession

from tickloom.durations import Ladder, Micros, format_duration, parse_duration
from tickloom.models.forecasts import FORECASTERS, Forecast
from tickloom.operators.moving import Ends
from tickloom.plans.catalog import QUERIES, Query
from tickloom.plans.health import jobs as health
from tickloom.plans.ingest import jobs as ingest
from tickloom.plans.learned import jobs as learned
from tickloom.plans.live.jobs import reconcile_outputs
from tickloom.plans.moves import jobs as moves
from tickloom.plans.moving import jobs as moving
from tickloom.plans.scoring import jobs as scoring
from tickloom.plans.store import jobs as store
from tickloom.session import JOB_DEFAULTS, open_session
from tickloom.sources.score_store import ScoreStore, open_store
from tickloom.sources.storage import write_table
from tickloom.sources.topics import PollLog, Start, Topic, open_topic
from tickloom.streaming import jobs as live
from tickloom.streaming.running import Clock, Run, Until, run_stages

# Holds ``user:password`` for the score store. A CLI option would expose it in the process list.
CREDENTIALS_ENV_VAR = "TICKLOOM_STORE_CREDENTIALS"

_PUBLISHED_ENDS = {mode.value: mode for mode in (Ends.SHORTEST_FILLED, Ends.AT_TICKS)}


def run_query(spark: SparkSession, name: Query, tables: str, output: str) -> None:
    """Run a named query on a folder of tables and write its result as Parquet."""
    write_table(name(spark, tables), output)


def list_queries() -> None:
    """Print the named queries with their descriptions."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query)}")


LIVE_JOBS = [
    live.publish_ticks,
    live.publish_moving_stats,
    live.publish_scores,
    live.load_scores,
    live.hand_over_scoring,
    live.polls_to_store,
    live.polls_to_all_outputs,
    live.publish_next_moves,
    live.publish_moves_at_once,
    live.land_ticks,
    live.land_distinct_ticks,
    live.resequence_ticks,
    live.track_latest_prices,
    live.record_bars,
    live.record_sessions,
    live.record_unmatched_ticks,
    live.record_alerts,
    live.record_anomalies,
]
BATCH_JOBS = [
    ingest.extract_polls,
    ingest.validate_ticks,
    ingest.republish_archive,
    ingest.merge_archive,
    ingest.compact_archive,
    ingest.refresh_buffer,
    moving.backfill_stats,
    scoring.backfill_scores,
    scoring.score_day,
    scoring.repair_scores,
    scoring.rescore_topics,
    moves.backfill_moves,
    moves.publish_eager_moves,
    store.set_up_store,
    store.upsert_scores,
    store.export_scores,
    store.expire_scores,
    reconcile_outputs,
    health.summarise_coverage,
    learned.fit_forecast,
    learned.apply_forecast,
    learned.fit_regimes,
    learned.assign_regimes,
    run_query,
]


def _make_choice_parser(choices: Mapping[str, Any]) -> Callable[[str], Any]:
    def parse_choice(name: str) -> Any:
        if name not in choices:
            raise ValueError(f"choose one of {', '.join(choices)}")
        return choices[name]

    return parse_choice


# Maps each parameter type to its argument parser and the metavar shown in the help.
_OPTION_TYPES: dict[Any, tuple[Callable[[str], Any], str]] = {
    str: (str, "PATH"),
    str | None: (str, "PATH"),
    Sequence[str]: (lambda text: text.split(","), "NAME,..."),
    int: (int, "N"),
    int | None: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    date | None: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (
        lambda text: datetime.strptime(text, "%Y-%m-%dT%H:%M%z"),
        "YYYY-MM-DDThh:mmZ",
    ),
    Micros: (parse_duration, "DURATION"),
    Ladder: (Ladder.parse, "DURATION,..."),
    PollLog: (PollLog, "PATH"),
    Topic: (open_topic, "PATH|kafka://..."),
    ScoreStore: (
        lambda uri: open_store(uri, os.environ.get(CREDENTIALS_ENV_VAR)),
        "PATH|mongodb://...",
    ),
    Start: (Start, "|".join(Start)),
    Ends: (_make_choice_parser(_PUBLISHED_ENDS), "|".join(_PUBLISHED_ENDS)),
    Until: (Until, "|".join(Until)),
    Clock: (Clock, "|".join(Clock)),
    Forecast: (_make_choice_parser(FORECASTERS), "|".join(FORECASTERS)),
    Query: (_make_choice_parser(QUERIES), "QUERY"),
}


def _get_option_parameters(target: Callable) -> list[inspect.Parameter]:
    """Return all parameters except the first, which is the Spark session or the run config."""
    return list(inspect.signature(target).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, param_type: Any
) -> None:
    parse, metavar = _OPTION_TYPES[param_type]

    def parse_argument(text: str) -> Any:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    is_required = param.default is param.empty
    help_text = None
    if not is_required and param.default is not None:
        help_text = f"default: {format_duration(param.default) if param_type == Micros else param.default}"
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        type=parse_argument,
        metavar=metavar,
        required=is_required,
        default=param.default,
        help=help_text,
    )


def build_parser(
    program: str, description: str, jobs: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for target in (job, Run) if job in LIVE_JOBS else (job,):
            type_hints = get_type_hints(target, include_extras=True)
            for param in _get_option_parameters(target):
                _add_option(subparser, param, type_hints[param.name])
    return parser


def run_command(
    options: argparse.Namespace, session_defaults: Mapping[str, str]
) -> None:
    """Run the job selected in ``options``, as parsed by a :func:`build_parser` parser."""
    if options.job is list_queries:
        list_queries()
        return

    def call_with_options(target: Callable, first_arg: object) -> Any:
        return target(
            first_arg,
            **{
                param.name: getattr(options, param.name)
                for param in _get_option_parameters(target)
            },
        )

    spark = open_session(f"tickloom {options.job.__name__}", session_defaults)
    if options.job in LIVE_JOBS:
        run_stages(call_with_options(options.job, call_with_options(Run, spark)))
    else:
        call_with_options(options.job, spark)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser(
        "tickloom",
        "Event-time analytics on price ticks.",
        [*LIVE_JOBS, *BATCH_JOBS, list_queries],
    )
    run_command(parser.parse_args(argv), JOB_DEFAULTS)

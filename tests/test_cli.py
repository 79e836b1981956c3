"""Test the command-line interface."""

import pytest

from tests.tables import (
    build_archive_rows,
    timestamp_at,
    build_message_rows,
    collect_sorted_rows,
    build_tick_message,
    write_tables,
)
from tickloom.cli import BATCH_JOBS, LIVE_JOBS, main
from tickloom.plans.catalog import QUERIES
from tickloom.session import JOB_DEFAULTS, settings


@pytest.fixture
def folder(spark, tmp_path):
    ticks = [("A", 0, 1.0), ("A", 1, 3.0)]
    messages = build_message_rows([build_tick_message(*tick) for tick in ticks])
    with settings(spark, JOB_DEFAULTS):
        yield write_tables(
            tmp_path, price_ticks=build_archive_rows(ticks), tick_messages=messages
        )


@pytest.mark.parametrize("job", LIVE_JOBS + BATCH_JOBS)
def test_help_lists_checkpoint_option_only_for_streaming_jobs(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    assert ("--checkpoint" in capsys.readouterr().out) == (job in LIVE_JOBS)


def test_invalid_option_value_reports_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main("backfill-stats --archive in --output out --grid soon".split())
    assert "not a duration" in capsys.readouterr().err


def test_batch_job_applies_cli_options(spark, folder):
    main(
        f"backfill-stats --archive {folder}/price_ticks.parquet --output {folder}/out --ladder 2s --grid 1s".split()
    )
    stats_df = spark.read.parquet(f"{folder}/out")
    assert collect_sorted_rows(stats_df, "window_end", "avg_2s") == [
        (timestamp_at(1), 1.0),
        (timestamp_at(2), 2.0),
        (timestamp_at(3), 3.0),
    ]


def test_streaming_job_applies_cli_options(spark, folder):
    run_options = f"--checkpoint {folder}/checkpoint --until drained"
    main(
        f"record-bars --source {folder}/tick_messages.parquet --table {folder}/out --length 10s {run_options}".split()
    )
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/out")) == [
        ("A", timestamp_at(0), 1.0, 3.0, 1.0, 3.0, 2.0, 2)
    ]


def test_runs_query_by_name(spark, folder):
    main(
        f"run-query --name tick_grid_conflation --tables {folder} --output {folder}/out".split()
    )
    assert spark.read.parquet(f"{folder}/out").count() == 2


def test_lists_all_queries_with_descriptions(capsys):
    main(["list-queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}

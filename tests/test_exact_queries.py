"""Test every query with an exact, deterministic result against its reference SQL."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tickloom.plans.catalog import QUERIES
from tickloom.plans.statements import load_sql_statements

STATEMENTS = load_sql_statements()

CORE_QUERIES = [
    "extract_ticks",
    "tick_message_validation",
    "moving_message_flatten",
    "moving_stats_backfill",
    "zscore_backfill",
    "next_move_backfill",
    "next_move_eager",
    "events_zscores",
    "stream_moving_stats",
    "stream_zscores",
    "stream_zscore_load",
    "stream_next_move",
]

# These queries read back a partitioned table, which has no files when it is empty.
PARTITIONED_QUERIES = [
    "stream_latest_price",
    "stream_tick_dedup",
    "stream_warm_start",
    "zscore_daily_increment",
    "zscore_store_retention",
    "zscore_store_upsert",
]

# These queries switch to a skew-handling plan when a group is too large for one task.
SPLITTING_QUERIES = [
    "events_next_move",
    "events_zscores",
    "forward_window_profile",
    "frozen_price_runs",
    "late_tick_audit",
    "moving_price_range",
    "next_move_eager",
    "next_move_threshold",
    "next_move_unbounded",
    "rising_chains",
    "sigma_clipped_stats",
    "stream_next_move",
    "stream_next_move_eager",
    "unscored_tick_reasons",
    "zscore_forward_returns",
    "zscore_late_repair",
    "zscore_vs_next_move",
]


def assert_matches_sql(spark, query_name, tables_dir):
    assert_same_rows(
        QUERIES[query_name](spark, str(tables_dir)),
        run_sql(STATEMENTS[query_name], tables_dir),
    )


def test_matches_sql_when_skewed_groups_exceed_broadcast_limit(
    spark, awkward_dir, small_groups, monkeypatch
):
    monkeypatch.setattr("tickloom.operators.skew._MAX_BROADCAST_GROUPS", 1)
    assert_matches_sql(spark, "zscore_backfill", awkward_dir)

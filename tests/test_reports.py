"""Tests for reports against reference implementations or hand-computed results. The invalid payloads are synthetic."""

import random
import statistics

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.tables import (
    build_archive_rows,
    timestamp_at,
    build_message_rows,
    collect_sorted_rows,
    write_rows,
    write_tables,
)
from tickloom.operators.skew import MAX_GROUP_ROWS_SETTING
from tickloom.operators.trades import backtest_mean_reversion
from tickloom.plans.catalog import QUERIES
from tickloom.plans.statements import load_sql_statements
from tickloom.plans.store import jobs as store
from tickloom.session import settings
from tickloom.sources import storage


def test_backtest_trades_match_sequential_reference(make_ticks):
    rng = random.Random(8)
    times = [rng.randrange(700) * 20 + rng.choice([0, 0.03]) for _ in range(900)]
    ticks = [("A", time, rng.gauss(50, 1)) for time in times] + [
        ("A", 14_000, 1.0),
        ("A", 14_020, 500.0),
    ]
    expected = []
    for time, quote in sorted({int(time): price for _, time, price in ticks}.items()):
        window_prices = [
            price
            for _, tick_time, price in ticks
            if time - 300 <= int(tick_time) < time
        ]
        if len(set(window_prices)) > 1:
            zscore = round(
                (quote - statistics.fmean(window_prices))
                / statistics.stdev(window_prices),
                4,
            )
            if (
                expected
                and expected[-1][3] is None
                and zscore * (1 if expected[-1][1] == "short" else -1) <= 0
            ):
                expected[-1][3:] = timestamp_at(time), (quote - expected[-1][2]) * (
                    -1 if expected[-1][1] == "short" else 1
                )
            if abs(zscore) >= 2 and not (expected and expected[-1][3] is None):
                expected.append(
                    [
                        timestamp_at(time),
                        "short" if zscore > 0 else "long",
                        quote,
                        None,
                        None,
                    ]
                )
    actual = collect_sorted_rows(
        backtest_mean_reversion(make_ticks(ticks)),
        "opened_at",
        "side",
        "open_price",
        "closed_at",
        "profit",
    )
    assert actual == list(map(tuple, expected))
    assert len(actual) > 20 and actual[-1][3] is None


def test_peers_are_found_across_blocks(spark, tmp_path):
    rng = random.Random(9)
    ticks = [
        (f"S{n}", 30 * bar, rng.gauss(50, 1))
        for n in range(12)
        for bar in rng.sample(range(30), 18 + n)
    ]
    ticks += [("FLAT", 30 * bar, 7.0) for bar in range(30)] + [
        ("É", *tick[1:]) for tick in ticks if tick[0] == "S11"
    ]
    tables_dir = write_tables(tmp_path, price_ticks=build_archive_rows(ticks))
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "200"}):
        peers_df = QUERIES["symbol_return_peers"](spark, tables_dir)
    assert_same_rows(
        peers_df, run_sql(load_sql_statements()["symbol_return_peers"], tables_dir)
    )
    assert peers_df.count() > 40


def test_schema_profile_counts_each_path_and_type_once_per_message(spark, tmp_path):
    valid_payloads = [
        '{"a": {"gone": 1}, "\\u0061": [{"b": 1e999}, {"b": 2}, {"b": "3"}, null]}',
        '{"a": true}',
    ]
    invalid_payloads = [None, "", "[]", "{} x", '{"a": NaN}', b'{"\xff": 1}']
    tables_dir = write_tables(
        tmp_path,
        tick_messages=build_message_rows(
            list(enumerate(valid_payloads + invalid_payloads))
        ),
    )
    assert collect_sorted_rows(QUERIES["topic_schema_profile"](spark, tables_dir)) == [
        (
            "tick_messages",
            *field_profile,
            timestamp_at(first_seen),
            timestamp_at(last_seen),
        )
        for *field_profile, first_seen, last_seen in [
            ("$", "object", 2, 0, 1),
            ("$", "unreadable", 6, 2, 7),
            ("$.a", "array", 1, 0, 0),
            ("$.a", "boolean", 1, 1, 1),
            ("$.a[]", "null", 1, 0, 0),
            ("$.a[]", "object", 1, 0, 0),
            ("$.a[].b", "number", 1, 0, 0),
            ("$.a[].b", "string", 1, 0, 0),
        ]
    ]


def test_incremental_expiry_after_interruption_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    rows = [
        (timestamp_at(second), "A", "1m", score)
        for second, score in [(-1, 1.0), (-2, 3.0), (-3, None), (5, 4.0), (60, 5.0)]
    ]
    tier_paths = str(tmp_path / "store"), str(tmp_path / "minutes")
    store.set_up_store(
        spark, write_rows(tmp_path / "rows.parquet", "zscore_rows", rows), tier_paths[0]
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_note", raise_interrupted)
        store.expire_scores(spark, *tier_paths, timestamp_at(0))
    for cutoff in (0, 60, 60):
        tiers_df = store.expire_scores(spark, *tier_paths, timestamp_at(cutoff))
    assert collect_sorted_rows(
        tiers_df,
        "event_time",
        "tier",
        "zscore_price",
        "row_count",
        "score_count",
        "max_zscore",
    ) == [
        (timestamp_at(-60), "minute", 2.0, 3, 2, 3.0),
        (timestamp_at(0), "minute", 4.0, 1, 1, 4.0),
        (timestamp_at(60), "raw", 5.0, 1, None, None),
    ]

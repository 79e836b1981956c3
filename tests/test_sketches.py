"""Validate the approximate queries against exact ranks and counts."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, floor, lit, log

from tests.comparing import run_sql
from tests.tables import collect_sorted_rows
from tickloom.durations import MINUTE
from tickloom.functions.times import timestamp_literal
from tickloom.operators import sketches
from tickloom.plans.catalog import QUERIES
from tickloom.plans.statements import prepend_shared_ctes

QUARTILES = (0.25, 0.5, 0.75)


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir, data_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.01")


def group_rows_by_key(rows, key_length):
    """Group rows by their first ``key_length`` columns (time zones dropped), keeping the other columns as values."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(
            part.replace(tzinfo=None) if hasattr(part, "tzinfo") else part
            for part in row[:key_length]
        )
        groups[key].append(row[key_length:])
    return groups


def fetch_sql_rows(statement, tables_dir):
    return [
        tuple(row.values())
        for row in run_sql(prepend_shared_ctes(statement), tables_dir).to_pylist()
    ]


def assert_quantiles(values, count, estimates, rank_error):
    values = np.ravel(values)
    assert count == len(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (quantile + rank_error) * count + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * count - 1


def assert_quantile_rows(actual, exact, per_mille, rank_error):
    assert actual.keys() == exact.keys()
    for key, rows in actual.items():
        assert [row[:2] for row in rows] == [(q, len(exact[key])) for q in per_mille]
        assert_quantiles(
            exact[key],
            rows[0][1],
            {q / 1000: estimate for q, _, estimate in rows},
            rank_error,
        )


def test_score_quantiles(spark, folder):
    scores_sql = (
        "SELECT window_name, zscore_price FROM zscore_rows WHERE isfinite(zscore_price)"
    )
    exact = group_rows_by_key(fetch_sql_rows(scores_sql, folder), 1)
    actual = group_rows_by_key(
        collect_sorted_rows(QUERIES["approx_zscore_quantiles"](spark, folder)), 1
    )
    assert_quantile_rows(actual, exact, [1, 10, 50, 500, 950, 990, 999], 0.0005)


def test_delay_quantiles(spark, folder):
    delays_sql = """-- uses: topic_ticks
        SELECT partition_no, date_trunc('hour', received_at), epoch_us(received_at - event_time) / 1e6 FROM topic_ticks
    """
    actual = group_rows_by_key(
        collect_sorted_rows(QUERIES["approx_delay_quantiles"](spark, folder)), 2
    )
    assert_quantile_rows(
        actual,
        group_rows_by_key(fetch_sql_rows(delays_sql, folder), 2),
        [500, 950, 990],
        0.002,
    )


def test_feed_coverage(spark, folder):
    counts_sql = """-- uses: ticks
        SELECT grain, date_trunc(grain, event_time), count(*), count(DISTINCT symbol), count(DISTINCT (symbol, slot))
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM ticks)
        GROUP BY ALL
    """
    exact = group_rows_by_key(fetch_sql_rows(counts_sql, folder), 3)
    actual = group_rows_by_key(
        collect_sorted_rows(QUERIES["approx_feed_coverage"](spark, folder)), 3
    )
    assert actual == {
        key: [pytest.approx(distinct, rel=0.05, abs=2)]
        for key, [distinct] in exact.items()
    }


def test_moving_quartiles(spark, folder):
    ticks = fetch_sql_rows(
        "-- uses: ticks\nSELECT symbol, date_trunc('minute', event_time), price FROM ticks",
        folder,
    )
    window_rows = (
        (symbol, window, minute + timedelta(minutes=offset + 1), price)
        for symbol, minute, price in ticks
        for window, minutes in (("5m", 5), ("1h", 60))
        for offset in range(minutes)
    )
    exact = group_rows_by_key(window_rows, 3)
    actual = group_rows_by_key(
        collect_sorted_rows(QUERIES["approx_moving_median"](spark, folder)), 3
    )
    assert actual.keys() == exact.keys()
    for key, [(count, *estimates)] in actual.items():
        assert_quantiles(exact[key], count, dict(zip(QUARTILES, estimates)), 0.01)


def test_moving_quartiles_weight_minutes_by_tick_count(spark):
    ids = np.arange(1, 200_000)
    minutes = np.log(ids).astype(int)
    prices = (ids * 7919 % 1009 + ids // 100 + 1).astype(float)
    ticks = spark.range(1, 200_000).select(
        lit("A").alias("symbol"),
        timestamp_literal(floor(log("id")) * MINUTE).alias("event_time"),
        expr("double(id * 7919 % 1009 + id div 100 + 1)").alias("price"),
    )
    windows = collect_sorted_rows(sketches.moving_quartiles(ticks))
    assert len(windows) == 2 * minutes.max() + 5 + 60
    for _, window, end, count, *estimates in windows:
        age = end.timestamp() // 60 - minutes
        window_prices = prices[(age > 0) & (age <= {"5m": 5, "1h": 60}[window])]
        assert_quantiles(window_prices, count, dict(zip(QUARTILES, estimates)), 0.01)

"""Tests for window, z-score and wait time semantics, using cases small enough to verify by hand."""

import math
import random

import pytest

from tests.tables import timestamp_at, collect_sorted_rows
from tickloom.durations import SECOND, TICK_ALLOWED_LATENESS, Ladder
from tickloom.functions.prices import is_late, is_valid_tick
from tickloom.operators.moves import next_moves
from tickloom.operators.moving import (
    exponential_moving_average,
    moving_stats,
    stats_at_ticks,
)
from tickloom.operators.scores import (
    compute_late_corrections,
    compute_score_rows,
    score_ticks,
)
from tickloom.sources.tables import Tables, read_archive

SHORT_WINDOWS = Ladder.parse("30s,1m")
SCALE_FACTORS = (1e-200, 1, 1e200)


def test_single_tick_produces_300_window_ends_with_null_stddev(make_ticks):
    stats = collect_sorted_rows(
        moving_stats(make_ticks([("A", -0.05, 7.0)])), "window_end", "avg_1h", "std_1h"
    )
    assert stats == [(timestamp_at(slot / 10), 7.0, None) for slot in range(300)]


def test_window_includes_start_and_excludes_end(make_ticks):
    ticks = make_ticks(
        [
            ("A", -30.000001, 1.0),
            ("A", -30, 2.0),
            ("A", -0.000001, 4.0),
            ("A", 0, 8.0),
            ("a", -1, 9.0),
        ]
    )
    stats = [
        row[2:]
        for row in collect_sorted_rows(stats_at_ticks(ticks, SHORT_WINDOWS))
        if row[1] == timestamp_at(0)
    ]
    assert stats == [
        ("1m", 3, pytest.approx(7 / 3), pytest.approx(math.sqrt(7 / 3))),
        ("30s", 2, 3.0, pytest.approx(math.sqrt(2))),
    ]


@pytest.mark.parametrize("spike", [1e15, 1e300])
def test_spike_does_not_affect_stats_after_leaving_window(make_ticks, spike):
    ticks = make_ticks(
        [
            ("A", 0, spike),
            ("A", 0, 0.1),
            *(("A", second, 0.1) for second in range(1, 60)),
        ]
    )
    stats = collect_sorted_rows(
        moving_stats(ticks, SHORT_WINDOWS, SECOND), "window_end", "avg_30s", "std_30s"
    )
    assert {
        row[1:] for row in stats if timestamp_at(31) <= row[0] <= timestamp_at(80)
    } == {(0.1, 0.0)}


def test_zscores_are_null_then_zero_then_nonzero_and_omitted_after_gap(make_ticks):
    ticks = make_ticks(
        [
            ("A", 0, 5.0),
            ("A", 1, 5.0),
            ("A", 2, 8.0),
            ("A", 2.05, 2.0),
            ("A", 3, 11.0),
            ("A", 34, 5.0),
        ]
    )
    assert collect_sorted_rows(
        score_ticks(ticks, SHORT_WINDOWS), "tick_id", "z_30s"
    ) == [
        (1, None),
        (2, 0.0),
        (3, 0.0),
        (4, pytest.approx(6 / math.sqrt(6))),
    ]


@pytest.mark.parametrize("per_instant, is_split", [(1, False), (1, True), (40, True)])
def test_zscores_are_scale_invariant(make_ticks, request, per_instant, is_split):
    if is_split:
        request.getfixturevalue("small_groups")
    rng = random.Random(3)
    prices = [83_000 + rng.randint(-3, 3) / 100 for _ in range(200)]
    ticks = [
        (str(scale), n // per_instant, price * scale)
        for scale in SCALE_FACTORS
        for n, price in enumerate(prices)
    ]
    scores = collect_sorted_rows(
        score_ticks(make_ticks(ticks), SHORT_WINDOWS).dropna(), "tick_id", "z_1m"
    )
    scaled_down, unscaled, scaled_up = (
        [score for tick_id, score in scores if tick_id // 200 == i] for i in range(3)
    )
    assert len(unscaled) == 200 - max(per_instant, 2)
    assert scaled_down == pytest.approx(unscaled, abs=1e-6)
    assert scaled_up == pytest.approx(unscaled, abs=1e-6)


def test_extreme_prices_have_same_stddev_within_and_across_slots(make_ticks):
    ticks = [
        ("one slot", 0, 1e200),
        ("one slot", 0, 1.0),
        ("two slots", -1, 1e200),
        ("two slots", 0, 1.0),
    ]
    stats = moving_stats(make_ticks(ticks), SHORT_WINDOWS)
    assert (
        collect_sorted_rows(stats.filter(stats.window_end == timestamp_at(1)), "std_1m")
        == [(pytest.approx(1e200 / math.sqrt(2)),)] * 2
    )


def test_on_time_scores_with_late_corrections_match_full_recompute(spark, awkward_dir):
    def collect_scores_by_key(scores_df):
        filled_df = scores_df.fillna(math.inf, "zscore_price")
        return {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                filled_df, "tick_id", "window_name", "zscore_price"
            )
        }

    ticks = read_archive(spark, Tables(spark, awkward_dir).archive).filter(
        is_valid_tick()
    )
    corrected = collect_scores_by_key(
        compute_score_rows(ticks.filter(~is_late(TICK_ALLOWED_LATENESS)))
    ) | collect_scores_by_key(compute_late_corrections(ticks))
    assert corrected == pytest.approx(
        collect_scores_by_key(compute_score_rows(ticks)), abs=1e-6, rel=1e-9
    )


def test_wait_times_ignore_equal_prices_and_timestamps_and_round_half_up(make_ticks):
    ticks = make_ticks(
        [
            ("A", 0, 5.0),
            ("A", 0, 9.0),
            ("A", 1, 5.0),
            ("A", 2.0005, 6.0),
            ("A", 20.5, 4.0),
        ]
    )
    assert collect_sorted_rows(
        next_moves(ticks), "tick_id", "higher_window", "lower_window"
    ) == [
        (0, 2.001, 20.0),
        (1, 20.0, 1.0),
        (2, 1.001, 19.5),
        (3, 20.0, 18.5),
        (4, 20.0, 20.0),
    ]


def test_ema_weights_halve_every_minute_across_midnight(make_ticks):
    averages = collect_sorted_rows(
        exponential_moving_average(make_ticks([("A", -60, 1.0), ("A", 0, 4.0)])),
        "total_weight",
        "avg_price",
    )
    assert averages == [pytest.approx((1.0, 1.0)), pytest.approx((1.5, 3.0))]

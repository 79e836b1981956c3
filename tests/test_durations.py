"""Test parsing and formatting of the durations and window sets used in configuration."""

import pytest

from tickloom.durations import (
    GRID_INTERVAL,
    DEFAULT_WINDOWS,
    SECOND,
    Ladder,
    format_duration,
    parse_duration,
)


@pytest.mark.parametrize(
    "text, seconds",
    [("100ms", 0.1), ("90s", 90), ("5m", 300), ("1h", 3600), ("2d", 172_800)],
)
def test_durations_round_trip(text, seconds):
    assert parse_duration(text) == seconds * SECOND
    assert format_duration(parse_duration(text)) == text


@pytest.mark.parametrize("text", ["", "0s", "-1s", "1.5s", "1M", "10"])
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError, match="not a duration"):
        parse_duration(text)


def test_window_set_is_sorted_by_duration():
    assert Ladder.parse("1h, 30s,5m").names == ("30s", "5m", "1h")
    assert DEFAULT_WINDOWS.in_slots(GRID_INTERVAL) == [
        300,
        600,
        3_000,
        9_000,
        18_000,
        36_000,
    ]


def test_window_set_rejects_duplicate_durations_and_misaligned_grids():
    with pytest.raises(ValueError, match="twice"):
        Ladder.parse("60s,1m")
    with pytest.raises(ValueError, match="not multiples"):
        DEFAULT_WINDOWS.in_slots(7 * SECOND)

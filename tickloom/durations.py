"""Durations as integer microseconds, and default timing settings for a tick feed."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Annotated

Micros = Annotated[int, "microseconds"]

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def parse_duration(text: str) -> Micros:
    """Parse a positive duration such as ``100ms``, ``30s``, ``5m``, ``1h`` or ``1d``."""
    match = re.fullmatch(r"([1-9]\d*)([a-z]+)", text)
    if not match or match[2] not in _UNITS:
        raise ValueError(f"{text!r} is not a duration such as 100ms, 30s, 5m, 1h or 1d")
    return int(match[1]) * _UNITS[match[2]]


def format_duration(duration: Micros) -> str:
    """Format a whole-millisecond duration in the shortest form that :func:`parse_duration` accepts."""
    unit = next(
        unit
        for unit, unit_micros in reversed(_UNITS.items())
        if duration % unit_micros == 0
    )
    return f"{duration // _UNITS[unit]}{unit}"


@dataclass(frozen=True)
class Ladder:
    """Window lengths that are computed together, shortest first, each named by its duration."""

    names: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> Ladder:
        """Parse a comma-separated list of durations such as ``30s,1m,5m``."""
        windows = cls(
            tuple(
                sorted((name.strip() for name in text.split(",")), key=parse_duration)
            )
        )
        if len(set(windows.lengths.values())) < len(windows.names):
            raise ValueError(f"{text!r} names a window length twice")
        return windows

    def __str__(self) -> str:
        return ",".join(self.names)

    @property
    def lengths(self) -> dict[str, Micros]:
        return {name: parse_duration(name) for name in self.names}

    @property
    def shortest(self) -> Micros:
        return parse_duration(self.names[0])

    @property
    def longest(self) -> Micros:
        return parse_duration(self.names[-1])

    def require_multiples_of(self, grid: Micros) -> None:
        """Raise ``ValueError`` unless every window is a multiple of ``grid``, so no slot crosses a window boundary."""
        misaligned = [name for name, length in self.lengths.items() if length % grid]
        if misaligned:
            raise ValueError(
                f"windows {misaligned} are not multiples of the {grid} microsecond grid"
            )

    def in_slots(self, grid: Micros) -> list[int]:
        """Return each window length as a number of grid slots."""
        self.require_multiples_of(grid)
        return [length // grid for length in self.lengths.values()]


# Feed defaults: six windows on a 100 ms grid, and a 20 s look-ahead for the next price move.
DEFAULT_WINDOWS = Ladder.parse("30s,1m,5m,15m,30m,1h")
GRID_INTERVAL = 100 * MILLISECOND
HORIZON = 20 * SECOND

# Micro-batch trigger interval for streaming jobs.
BATCH_INTERVAL = 5 * SECOND

# For sparse series with minutes between points. Timestamps keep microsecond precision.
SPARSE_WINDOWS = Ladder.parse("30m,1h,6h")
NO_GRID = 1

# How long after its event time a message may arrive. Each stage allows 10 s more than the previous one.
TICK_ALLOWED_LATENESS = 10 * SECOND
STATS_ALLOWED_LATENESS = 20 * SECOND
SCORE_ALLOWED_LATENESS = 30 * SECOND

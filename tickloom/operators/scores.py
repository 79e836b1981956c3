"""Z-scores of ticks against their trailing windows, and analysis of subsequent price moves."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    signum,
    when,
)

from tickloom.durations import (
    GRID_INTERVAL,
    HORIZON,
    DEFAULT_WINDOWS,
    MINUTE,
    SECOND,
    TICK_ALLOWED_LATENESS,
    Ladder,
    Micros,
)
from tickloom.functions.prices import (
    SCORE_ROUNDING_TOLERANCE,
    is_late,
    reaches_threshold,
    zscore,
)
from tickloom.functions.reshape import explode_by_label, explode_by_window
from tickloom.functions.times import floor_time
from tickloom.operators.measures import (
    Crossing,
    LastPrice,
    Measure,
    Moments,
    Span,
    TickCount,
    trailing_spans,
)
from tickloom.operators.moves import mean_wait_aggregates
from tickloom.operators.slices import measure_ticks


def _floor_to_grid(ticks: DataFrame, grid: Micros) -> DataFrame:
    return ticks.withColumn("event_time", floor_time("event_time", grid))


def zscore_for_span(span_name: str) -> Column:
    """Return the z-score of a row's price against the :class:`Moments` of the named span."""
    return zscore(col("price"), col(f"avg_{span_name}"), col(f"std_{span_name}"))


def score_ticks(
    ticks: DataFrame,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
    *,
    only: Column | bool = True,
    also: Sequence[Measure] = (),
) -> DataFrame:
    """Floor each tick's time ``t`` to the grid and add ``z_<w>``, its z-score against ``[t - w, t)``.

    As in the streaming jobs, a tick is dropped if its shortest window is empty. Ticks for which
    ``only`` is false contribute to window statistics but aren't scored. Additional measures in
    ``also`` are computed in the same pass.
    """
    ladder.require_multiples_of(grid)
    return (
        measure_ticks(
            _floor_to_grid(ticks, grid),
            [Moments(trailing_spans(ladder)), *also],
            asks=only,
        )
        .filter(col(f"count_{ladder.names[0]}") > 0)
        .withColumns({f"z_{name}": zscore_for_span(name) for name in ladder.names})
        .drop(
            *(f"{result}_{name}" for name in ladder.names for result in Moments.results)
        )
    )


def compute_score_rows(
    ticks: DataFrame, ladder: Ladder = DEFAULT_WINDOWS, grid: Micros = GRID_INTERVAL
) -> DataFrame:
    """Return z-scores in long format, with one row per tick and window."""
    scores = explode_by_window(ladder, lambda name: {"zscore_price": col(f"z_{name}")})
    return score_ticks(ticks, ladder, grid).select(*ticks.drop("price").columns, scores)


def find_extreme_ticks(
    ticks: DataFrame,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
    threshold: float = 3.0,
) -> DataFrame:
    """Return ticks whose absolute z-score reaches ``threshold`` in any window, with the count of such windows."""
    is_extreme = {
        name: coalesce(reaches_threshold(col(f"z_{name}"), threshold), lit(False))
        for name in ladder.names
    }
    return (
        score_ticks(ticks, ladder, grid)
        .select(
            "tick_id",
            "symbol",
            "event_time",
            "price",
            reduce(add, (flag.cast("int") for flag in is_extreme.values())).alias(
                "windows_hit"
            ),
            coalesce(
                *(when(is_extreme[name], name) for name in reversed(ladder.names))
            ).alias("longest_window"),
            greatest(lit(0.0), *(F.abs(f"z_{name}") for name in ladder.names)).alias(
                "peak"
            ),
        )
        .filter(col("windows_hit") > 0)
    )


def compute_late_corrections(
    ticks: DataFrame,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
    allowed_lateness: Micros = TICK_ALLOWED_LATENESS,
) -> DataFrame:
    """Recompute the z-scores affected by late data: those of late ticks and of windows containing one.

    ``ticks`` must include a ``received_at`` column.
    """

    def build_fields(name: str) -> dict[str, Column]:
        return {
            "is_late": col("is_late"),
            "late_ticks": col(f"tally_{name}"),
            "zscore_price": col(f"z_{name}"),
        }

    flagged_ticks = ticks.withColumn("is_late", is_late(allowed_lateness)).drop(
        "received_at"
    )
    return (
        score_ticks(
            flagged_ticks,
            ladder,
            grid,
            also=[TickCount(trailing_spans(ladder), "is_late")],
        )
        .select("tick_id", explode_by_window(ladder, build_fields))
        .filter(col("is_late") | (col("late_ticks") > 0))
    )


def waits_by_score_band(
    ticks: DataFrame,
    ladder: Ladder = DEFAULT_WINDOWS,
    grid: Micros = GRID_INTERVAL,
    horizon: Micros = HORIZON,
    max_band: int = 3,
) -> DataFrame:
    """Compute the mean time to the next higher and lower price per symbol, window and integer z-score band."""
    score = col("score")
    scores = explode_by_window(ladder, lambda name: {"score": col(f"z_{name}")})
    band = (
        signum(score) * least(F.abs(score) + SCORE_ROUNDING_TOLERANCE, lit(max_band))
    ).cast("int")
    return (
        score_ticks(
            ticks.drop("tick_id"),
            ladder,
            grid,
            also=[Crossing([Span.after("wait", horizon)])],
        )
        .select("symbol", "higher_wait", "lower_wait", scores)
        .filter(score.isNotNull())
        .groupBy("symbol", "window_name", band.alias("band"))
        .agg(count("*").alias("tick_count"), *mean_wait_aggregates(horizon))
    )


def compute_signal_returns(
    ticks: DataFrame,
    window: Micros = 5 * MINUTE,
    threshold: float = 2.0,
    horizons_s: Sequence[int] = (20, 60, 300),
    grid: Micros = GRID_INTERVAL,
) -> DataFrame:
    """Summarize forward returns after absolute z-scores reach ``threshold``, exiting at each horizon's last tick."""
    measures = [
        Moments([Span.before("past", window)]),
        LastPrice(
            [Span.after(f"{seconds}s", seconds * SECOND) for seconds in horizons_s]
        ),
    ]
    score = zscore_for_span("past")
    exit_price = col("exit_price")
    return (
        measure_ticks(_floor_to_grid(ticks, grid), measures)
        .filter(reaches_threshold(score, threshold))
        .select(
            "symbol",
            "price",
            when(score > 0, "high").otherwise("low").alias("side"),
            explode_by_label(
                "horizon_s",
                horizons_s,
                lambda seconds: {"exit_price": col(f"last_{seconds}s")},
            ),
        )
        .filter(exit_price.isNotNull())
        .groupBy("symbol", "side", "horizon_s")
        .agg(
            count("*").alias("signal_count"),
            count_if(exit_price > col("price")).alias("gain_count"),
            avg(exit_price / col("price")).alias("avg_growth"),
        )
    )

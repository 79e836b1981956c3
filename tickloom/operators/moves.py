"""Wait times from each tick to the next higher and next lower price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    when,
)

from tickloom.durations import BATCH_INTERVAL, HORIZON, HOUR, MINUTE, SECOND, Micros
from tickloom.functions.prices import wait_seconds
from tickloom.functions.reshape import explode_by_label
from tickloom.functions.times import floor_time, period_index, shift_time
from tickloom.operators.crossings import SIDES, min_max_prices, find_first_crossings
from tickloom.operators.measures import Barriers, PriceRange, LastPrice, Span, TickCount
from tickloom.operators.ordering import with_hourly_buckets, with_preceding_max
from tickloom.operators.slices import measure_ticks
from tickloom.sources.storage import materialize

FIVE_BASIS_POINTS = Barriers(upper=1.0005, lower=0.9995, touching_counts=True)

# Number of salt values per (symbol, block) key when joining quotes to the batches that search them.
_NUM_SALT_BUCKETS = 8


def _convert_waits_to_seconds(crossings: DataFrame, horizon: Micros) -> DataFrame:
    wait_columns = {
        f"{side}_window": wait_seconds(f"{side}_wait", horizon) for side in SIDES
    }
    return crossings.withColumns(wait_columns).drop(
        "price", "higher_wait", "lower_wait"
    )


def first_move_direction() -> Column:
    """Return the direction of a row's first crossing: ``up``, ``down``, ``both`` or ``none``."""
    higher = col("higher_wait")
    lower = col("lower_wait")
    return (
        when(higher.isNull() & lower.isNull(), "none")
        .when(lower.isNull() | (higher < lower), "up")
        .when(higher.isNull() | (lower < higher), "down")
        .otherwise("both")
    )


def mean_wait_aggregates(horizon: Micros) -> list[Column]:
    """Build aggregates for the mean wait in seconds per direction, using ``horizon`` for missing crossings."""
    return [
        (avg(coalesce(f"{side}_wait", lit(horizon))) / SECOND).alias(
            f"avg_{side}_window"
        )
        for side in SIDES
    ]


def next_moves(
    ticks: DataFrame,
    horizon: Micros = HORIZON,
    *,
    asks: Column | bool = True,
    fits_a_task: bool = False,
) -> DataFrame:
    """Compute the seconds until the symbol's next strictly higher and lower prices, capped at ``horizon``.

    Ticks with a null symbol belong to no series, so their wait is the full horizon.
    """
    crossings = find_first_crossings(
        ticks, horizon, asks=asks, quotes=isnotnull("symbol"), fits_a_task=fits_a_task
    )
    return _convert_waits_to_seconds(crossings, horizon)


def find_unbounded_moves(ticks: DataFrame) -> DataFrame:
    """Find when the price first rises above and falls below each tick's price, with no time limit."""
    crossing_times = [
        shift_time("event_time", col(f"{side}_wait")).alias(f"{side}_at")
        for side in SIDES
    ]
    return find_first_crossings(ticks, None).select(
        "tick_id", "symbol", "event_time", *crossing_times
    )


def find_barrier_moves(
    ticks: DataFrame,
    barriers: Barriers = FIVE_BASIS_POINTS,
    horizon: Micros = 5 * MINUTE,
) -> DataFrame:
    """Find when the price first hits each tick's upper and lower barriers, and which is hit first."""
    return find_first_crossings(ticks, horizon, barriers).select(
        "tick_id",
        shift_time("event_time", col("higher_wait")).alias("up_at"),
        shift_time("event_time", col("lower_wait")).alias("down_at"),
        first_move_direction().alias("first_side"),
    )


def summarize_hourly_moves(ticks: DataFrame, horizon: Micros = HORIZON) -> DataFrame:
    """Aggregate first-move direction counts and mean wait times per symbol and hour."""
    direction_by_column = {
        "up_first": "up",
        "down_first": "down",
        "both_at_once": "both",
        "no_move": "none",
    }
    return (
        find_first_crossings(ticks.drop("tick_id"), horizon)
        .groupBy("symbol", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("tick_count"),
            *(
                count_if(first_move_direction() == direction).alias(name)
                for name, direction in direction_by_column.items()
            ),
            *mean_wait_aggregates(horizon),
        )
    )


def compute_wait_cdf(
    ticks: DataFrame, max_wait_s: int = HORIZON // SECOND
) -> DataFrame:
    """Compute the fraction of ticks followed by a move within 1, 2, ... seconds, per symbol and direction."""

    def build_cumulative_counts(side: str) -> Column:
        counts = [
            count_if(col(f"{side}_wait") <= seconds * SECOND)
            for seconds in range(1, max_wait_s + 1)
        ]
        return array(*counts).alias(side)

    return (
        find_first_crossings(ticks.drop("tick_id"), max_wait_s * SECOND)
        .groupBy("symbol")
        .agg(count("*").alias("tick_count"), *map(build_cumulative_counts, SIDES))
        .select(
            "symbol",
            "tick_count",
            explode_by_label("direction", SIDES, lambda side: {"counts": col(side)}),
        )
        .select(
            "symbol",
            "direction",
            "tick_count",
            posexplode("counts").alias("position", "moved_count"),
        )
        .select(
            "symbol",
            "direction",
            (col("position") + 1).alias("horizon_s"),
            "tick_count",
            "moved_count",
            (col("moved_count") / col("tick_count")).alias("moved_share"),
        )
    )


def compute_forward_stats(ticks: DataFrame, horizon: Micros = HORIZON) -> DataFrame:
    """Compute the count, price range and last price of the ticks within ``horizon`` after each tick."""
    forward_spans = [Span.after("price", horizon)]
    return measure_ticks(
        ticks,
        [TickCount(forward_spans), PriceRange(forward_spans), LastPrice(forward_spans)],
    ).select(
        "tick_id",
        col("tally_price").alias("follower_count"),
        "min_price",
        "max_price",
        "last_price",
    )


def find_eager_moves(
    ticks: DataFrame,
    horizon: Micros = HORIZON,
    batch_interval: Micros = BATCH_INTERVAL,
    *,
    asks: Column | bool = True,
    fits_a_task: bool = False,
) -> DataFrame:
    """Compute the wait times a consumer would report if it emitted results immediately for each micro-batch.

    ``ticks`` must include ``message_id`` and ``received_at``, which assigns them to batches of
    ``batch_interval``. Each tick is compared with its own batch and a buffer: ticks from earlier batches
    that are at most ``horizon`` older than the latest event time in those batches. All batches are
    evaluated in one pass, each as a separate series.
    Ticks for which ``asks`` is false are searched but produce no output. Set ``fits_a_task`` if every
    symbol fits in one task, to skip buffer materialization and skew detection.
    """
    query_id = when(lit(asks), col("message_id")).alias("message_id")
    batch = floor_time("received_at", batch_interval).alias("batch")
    batched_ticks = ticks.select(query_id, "symbol", "event_time", "price", batch)
    buffered = _buffered_quotes(batched_ticks, horizon)
    visible_ticks = batched_ticks.unionByName(
        buffered if fits_a_task else materialize(buffered), allowMissingColumns=True
    )
    search_options = {
        "asks": isnotnull("message_id"),
        "quotes": isnotnull("symbol"),
        "series": ["symbol", "batch"],
    }
    return _convert_waits_to_seconds(
        find_first_crossings(
            visible_ticks, horizon, **search_options, fits_a_task=fits_a_task
        ),
        horizon,
    ).drop("batch")


def _buffered_quotes(batched_ticks: DataFrame, horizon: Micros) -> DataFrame:
    """Return each batch's buffered quotes that may fall within ``horizon`` after one of its ticks."""
    batch_max_times = batched_ticks.groupBy("batch").agg(
        F.max("event_time").alias("newest")
    )
    buffer_starts = with_preceding_max(
        with_hourly_buckets(batch_max_times, "batch"),
        ["batch"],
        "newest",
        "newest_before",
    ).select("batch", shift_time("newest_before", -horizon).alias("buffer_start"))
    block = period_index("event_time", horizon)
    search_blocks = (
        batched_ticks.withColumn("block", explode(array(block, block + 1)))
        .groupBy("symbol", "block", "batch")
        .agg(F.min("event_time").alias("search_start"))
        .join(buffer_starts, "batch")
        .filter(col("block") >= period_index("buffer_start", horizon))
    )
    # Only quotes that set a new low or high for their timestamp matter, which prunes most rows of a hot timestamp.
    extremes = min_max_prices(
        batched_ticks, ["symbol", "event_time", col("batch").alias("first_seen")]
    )
    arrival_window = Window.partitionBy("symbol", "event_time").orderBy(
        "first_seen", "price"
    )
    low, high = (
        agg_func("price").over(
            arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        for agg_func in (F.min, F.max)
    )
    quotes = extremes.withColumn("is_known", col("price").between(low, high)).filter(
        "is_known IS NOT TRUE"
    )
    event_time = col("event_time")
    return (
        quotes.withColumns(
            {
                "block": block,
                "salt": pmod(F.hash("event_time", "price"), lit(_NUM_SALT_BUCKETS)),
            }
        )
        .join(
            search_blocks.withColumn(
                "salt", explode(lit(list(range(_NUM_SALT_BUCKETS))))
            ),
            ["symbol", "block", "salt"],
        )
        .filter(col("first_seen") < col("batch"))
        .filter(
            (event_time >= col("buffer_start")) & (event_time > col("search_start"))
        )
        .select("symbol", "event_time", "price", "batch")
    )

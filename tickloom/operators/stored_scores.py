"""Maintenance and reporting for z-scores stored as flat rows.

Stored rows may have a null symbol, timestamp or score, be duplicated, or have unknown window names.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.durations import HOUR, DEFAULT_WINDOWS, MINUTE, SECOND, Ladder, Micros
from tickloom.functions.prices import correlation, is_finite, stable_stddev_samp
from tickloom.functions.reshape import filter_window_entries, explode_by_window
from tickloom.functions.times import floor_div, floor_time, utc_date
from tickloom.operators.ordering import with_hourly_buckets, find_runs, with_count_below

INSTANT_KEYS = ["symbol", "event_time"]
SCORE_GROUP_KEYS = ["event_time", "symbol", "window_name"]


def _drop_null_keys(scores: DataFrame) -> DataFrame:
    return scores.filter(isnotnull("symbol") & isnotnull("event_time"))


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return _drop_null_keys(scores).filter(is_finite("zscore_price"))


def _filter_ladder_windows(scores: DataFrame, ladder: Ladder) -> DataFrame:
    return scores.filter(col("window_name").isin(*ladder.names))


def _max_score_per_window(ladder: Ladder) -> list[Column]:
    """Build aggregate expressions for ``z_<w>``, the maximum finite score of each window."""
    finite_score = when(is_finite("zscore_price"), col("zscore_price"))
    return [
        F.max(when(col("window_name") == name, finite_score)).alias(f"z_{name}")
        for name in ladder.names
    ]


def build_score_vectors(
    scores: DataFrame, ladder: Ladder = DEFAULT_WINDOWS
) -> DataFrame:
    """Pivot to one row per symbol and timestamp with each window's maximum finite score, or null."""
    return (
        _filter_ladder_windows(_filter_valid_scores(scores), ladder)
        .groupBy(INSTANT_KEYS)
        .agg(*_max_score_per_window(ladder))
    )


def pivot_complete_scores(
    scores: DataFrame, ladder: Ladder = DEFAULT_WINDOWS
) -> DataFrame:
    """Pivot like :func:`build_score_vectors`, keeping timestamps with a row for every window, scored or not."""
    is_complete = lit(True)
    for name in ladder.names:
        is_complete &= bool_or(col("window_name") == name)
    return (
        _filter_ladder_windows(_drop_null_keys(scores), ladder)
        .groupBy(INSTANT_KEYS)
        .agg(*_max_score_per_window(ladder), is_complete.alias("is_complete"))
        .filter("is_complete")
        .drop("is_complete")
    )


def nest_scores(scores: DataFrame, ladder: Ladder = DEFAULT_WINDOWS) -> DataFrame:
    """Collect a ``zscores`` array per symbol and timestamp, sorted by window length, then score with nulls last.

    Duplicate rows are reduced to counts before the shuffle and only expanded in the final array.
    """
    # Group by the score as a string to keep -0.0 distinct from 0.0.
    grouped_scores = _filter_ladder_windows(_drop_null_keys(scores), ladder).groupBy(
        *SCORE_GROUP_KEYS, expr("string(zscore_price) AS digits")
    )
    score_counts = grouped_scores.agg(
        F.max("zscore_price").alias("zscore_price"),
        count("*").cast("int").alias("copies"),
    )
    sortable_entry = struct(
        array_position(lit(list(ladder.names)), col("window_name")),
        isnull("zscore_price"),
        struct(col("window_name").alias("window"), "zscore_price").alias("entry"),
        "copies",
    )
    repeated_entries = transform(
        sort_array(collect_list(sortable_entry)),
        lambda row: array_repeat(row["entry"], row["copies"]),
    )
    return score_counts.groupBy(INSTANT_KEYS).agg(
        flatten(repeated_entries).alias("zscores")
    )


def get_latest_updates(
    messages: DataFrame, ladder: Ladder = DEFAULT_WINDOWS
) -> DataFrame:
    """Return score rows from the latest decoded message with entries for each symbol, timestamp and window."""
    window_scores = explode_by_window(
        ladder,
        lambda name: {"scores": filter_window_entries("zscores", name)["zscore_price"]},
    )
    latest_update = max_by(
        struct("scores", "message_id"), struct("received_at", "message_id")
    )
    return (
        _drop_null_keys(messages)
        .select(*INSTANT_KEYS, "received_at", "message_id", window_scores)
        .filter(size("scores") > 0)
        .groupBy(SCORE_GROUP_KEYS)
        .agg(latest_update.alias("newest"))
        .select(
            *SCORE_GROUP_KEYS,
            explode("newest.scores").alias("zscore_price"),
            "newest.message_id",
        )
    )


def audit_collections(scores: DataFrame, ladder: Ladder = DEFAULT_WINDOWS) -> DataFrame:
    """Count duplicate rows and timestamps present only in other windows, per symbol, date and window."""
    window_filters = {name: col("window_name") == name for name in ladder.names}
    score_counts = (
        _filter_ladder_windows(_drop_null_keys(scores), ladder)
        .groupBy(*SCORE_GROUP_KEYS, "zscore_price")
        .count()
    )
    timestamp_counts = score_counts.groupBy(INSTANT_KEYS).agg(
        *(
            F.sum(when(in_window, col("count")).otherwise(0)).alias(f"rows_{name}")
            for name, in_window in window_filters.items()
        ),
        *(
            count_if(in_window).alias(f"distinct_{name}")
            for name, in_window in window_filters.items()
        ),
    )

    def build_aggregates(name: str) -> dict[str, Column]:
        row_count = col(f"rows_{name}")
        return {
            "row_count": F.sum(row_count),
            "instant_count": count_if(row_count > 0),
            "missing_instants": count_if(row_count == 0),
            "repeated_rows": F.sum(row_count - col(f"distinct_{name}")),
        }

    return timestamp_counts.groupBy(
        "symbol", utc_date("event_time").alias("event_date")
    ).agg(explode_by_window(ladder, build_aggregates))


def find_extreme_episodes(
    scores: DataFrame, threshold: float = 3.0, max_gap: Micros = 30 * SECOND
) -> DataFrame:
    """Find runs of consecutive timestamps whose maximum absolute score is at least ``threshold``."""
    peak_scores = (
        _filter_valid_scores(scores)
        .groupBy(SCORE_GROUP_KEYS)
        .agg(F.max(F.abs("zscore_price")).alias("peak"))
        .withColumns({"is_extreme": col("peak") >= threshold, "instant_count": lit(1)})
    )
    return find_runs(
        with_hourly_buckets(peak_scores, "event_time"),
        keys=["symbol", "window_name"],
        order=["event_time"],
        state="is_extreme",
        max_gap=max_gap,
        totals={"instant_count": F.sum, "peak": F.max},
        is_wanted=col("is_extreme"),
    ).drop("is_extreme")


def get_top_extremes(scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` distinct score rows by absolute z-score per symbol, window and date.

    Spark applies the ``top_n`` limit within each task before the shuffle.
    """
    group_keys = ["symbol", "window_name", "event_date"]
    rank_window = Window.partitionBy(group_keys).orderBy(
        F.abs("zscore_price").desc(), "event_time", desc("zscore_price")
    )
    return (
        _filter_valid_scores(scores)
        .select(
            *SCORE_GROUP_KEYS,
            "zscore_price",
            utc_date("event_time").alias("event_date"),
        )
        .distinct()
        .select(
            *group_keys,
            row_number().over(rank_window).alias("rank_no"),
            "event_time",
            "zscore_price",
        )
        .filter(col("rank_no") <= top_n)
    )


def summarize_hourly_scores(scores: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compute missing, zero and extreme score counts, mean and standard deviation per symbol, window and hour."""
    finite_score = when(is_finite("zscore_price"), col("zscore_price"))
    return (
        _drop_null_keys(scores)
        .groupBy(
            "symbol", "window_name", floor_time("event_time", HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("row_count"),
            count_if(finite_score.isNull()).alias("missing_count"),
            count_if(finite_score == 0).alias("zero_count"),
            count_if(F.abs(finite_score) >= threshold).alias("extreme_count"),
            avg(finite_score).alias("avg_zscore"),
            stable_stddev_samp(finite_score).alias("std_zscore"),
        )
    )


def compute_market_breadth(scores: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Compute high and low counts and the median per window and minute, using each symbol's latest score.

    The exact median is derived from cumulative counts, so no task has to hold all symbols' scores.
    """
    group_keys = ["window_name", "minute_start"]
    score_counts = (
        _filter_valid_scores(scores)
        .groupBy(
            "window_name",
            floor_time("event_time", MINUTE).alias("minute_start"),
            "symbol",
        )
        .agg(
            F.max(struct("event_time", "zscore_price"))["zscore_price"].alias("reading")
        )
        .groupBy(*group_keys, "reading")
        .agg(count("*").alias("symbols"))
    )
    score = col("reading")
    symbol_count = col("symbols")
    count_below = col("count_below")

    def get_score_at_rank(rank: Column) -> Column:
        return F.max(
            when((count_below <= rank) & (rank < count_below + symbol_count), score)
        )

    middle_scores = [
        get_score_at_rank(floor_div(col("count_all") - offset, 2)) for offset in (0, 1)
    ]
    return (
        with_count_below(score_counts, group_keys, "reading", symbol_count)
        .groupBy(group_keys)
        .agg(
            F.sum(symbol_count).alias("symbol_count"),
            F.sum(when(score >= threshold, symbol_count).otherwise(0)).alias(
                "high_count"
            ),
            F.sum(when(score <= -threshold, symbol_count).otherwise(0)).alias(
                "low_count"
            ),
            (middle_scores[0] / 2 + middle_scores[1] / 2).alias("median_zscore"),
        )
    )


def compute_window_correlations(
    scores: DataFrame, ladder: Ladder = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the correlation of scores at shared timestamps per symbol and pair of windows."""
    window_pairs = [
        struct(
            lit(short_window).alias("short_window"),
            lit(long_window).alias("long_window"),
            col(f"z_{short_window}").alias("short_score"),
            col(f"z_{long_window}").alias("long_score"),
        )
        for short_window, long_window in combinations(ladder.names, 2)
    ]
    return (
        build_score_vectors(scores, ladder)
        .select("symbol", inline(array(*window_pairs)))
        .filter(isnotnull("short_score") & isnotnull("long_score"))
        .groupBy("symbol", "short_window", "long_window")
        .agg(
            count("*").alias("instant_count"),
            correlation("short_score", "long_score").alias("correlation"),
        )
    )


def summarize_minute_scores(scores: DataFrame) -> DataFrame:
    """Compute the row count and the count, min, max and mean of finite scores per symbol, window and minute."""
    finite_score = when(is_finite("zscore_price"), col("zscore_price"))
    return scores.groupBy(
        "symbol", "window_name", floor_time("event_time", MINUTE).alias("event_time")
    ).agg(
        avg(finite_score).alias("zscore_price"),
        count("*").alias("row_count"),
        count(finite_score).alias("score_count"),
        F.min(finite_score).alias("min_zscore"),
        F.max(finite_score).alias("max_zscore"),
    )

"""Named queries for monitoring feed health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.durations import DAY, HOUR
from tickloom.functions.prices import is_valid_tick
from tickloom.operators import health, profiles, sketches
from tickloom.plans.health import jobs
from tickloom.sources.storage import scratch_folder
from tickloom.sources.tables import Tables, read_archive


def late_tick_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ticks that would be dropped at each allowed lateness setting."""
    return health.lateness_by_allowance(
        read_archive(spark, Tables(spark, folder).archive).filter(is_valid_tick())
    )


def unscored_tick_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report why the streaming jobs would leave an archived tick unscored."""
    return health.find_unscored_ticks(
        read_archive(spark, Tables(spark, folder).archive)
    )


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed gaps longer than the shortest window."""
    return health.find_feed_gaps(Tables(spark, folder).ticks())


def frozen_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale periods in which a feed repeats the same price."""
    return health.find_stale_prices(Tables(spark, folder).ticks())


def poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize price service poll outcomes per symbol and minute."""
    return health.summarize_poll_outcomes(Tables(spark, folder).polls.read(spark))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival delay quantiles per topic partition and hour, to validate the allowed lateness."""
    return sketches.delay_quantiles(Tables(spark, folder).published_ticks())


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of symbols and populated grid slots per hour and per day."""
    hourly_sketches = jobs.summarise_coverage(
        spark, Tables(spark, folder).archive, f"{scratch_folder(spark)}/coverage"
    )
    hourly_rollup, daily_rollup = (
        sketches.roll_up_coverage(hourly_sketches, period).select(
            lit(grain).alias("grain"), "*"
        )
        for grain, period in (("hour", HOUR), ("day", DAY))
    )
    return hourly_rollup.unionByName(daily_rollup)


def topic_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types observed in each topic, including when they were first seen."""
    tables = Tables(spark, folder)
    topics = {
        "tick": tables.tick_topic,
        "moving": tables.stats_topic,
        "zscore": tables.score_topic,
    }
    topic_dfs = (
        topic.read(spark).withColumn("topic", lit(f"{message_type}_messages"))
        for message_type, topic in topics.items()
    )
    return profiles.profile_json_fields(reduce(DataFrame.union, topic_dfs))

"""Skew detection and key salting for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tickloom.sources.storage import materialize

MAX_GROUP_ROWS_SETTING = "spark.tickloom.maxGroupRows"
SALT_COUNT = "_parts"
SALT = "_salt"

# Twice the row count of the longest standard slice for a 10 Hz feed; about 300 MB in a Python worker.
_DEFAULT_MAX_GROUP_ROWS = 400_000
# Each entry is a hash and a count, so this caps the broadcast at a few megabytes.
_MAX_BROADCAST_GROUPS = 100_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered skewed and is split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


class Crowds:
    """Skewed groups that exceed :func:`get_max_group_rows`, with the number of salts each needs.

    Groups are identified by a hash of their keys. A hash collision only causes an unnecessary split.
    """

    def __init__(self, keys: Sequence[str], salt_counts: DataFrame) -> None:
        self._keys = list(keys)
        self._parts = salt_counts

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Crowds | None:
        """Detect skewed groups in one pass with partial aggregation. Return ``None`` if there are none."""
        spark = df.sparkSession
        max_rows = get_max_group_rows(spark)
        salt_counts = (
            df.groupBy(xxhash64(*keys).alias("_group"))
            .count()
            .filter(col("count") > max_rows)
            .select("_group", ceil(2 * col("count") / max_rows).alias(SALT_COUNT))
        )
        collected_counts = salt_counts.limit(_MAX_BROADCAST_GROUPS + 1).toArrow()
        if collected_counts.num_rows == 0:
            return None
        if collected_counts.num_rows > _MAX_BROADCAST_GROUPS:
            return cls(keys, materialize(salt_counts))
        return cls(keys, broadcast(spark.createDataFrame(collected_counts)))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COUNT``: the number of salts for the row's group, or 1 if it isn't skewed."""
        joined = df.withColumn("_group", xxhash64(*self._keys)).join(
            self._parts, "_group", "left"
        )
        return joined.select(
            *df.columns, coalesce(SALT_COUNT, lit(1)).alias(SALT_COUNT)
        )

    def inside(self, df: DataFrame) -> DataFrame:
        return self.tag(df).filter(col(SALT_COUNT) > 1).drop(SALT_COUNT)

    def outside(self, df: DataFrame) -> DataFrame:
        return self.tag(df).filter(col(SALT_COUNT) == 1).drop(SALT_COUNT)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add ``SALT``, assigning each row one of its group's salt values.

        Salts are assigned round-robin, so exact duplicates are distributed too. Each partition is
        sorted first to keep the assignment deterministic across task retries.
        """
        sorted_rows = self.tag(df).sortWithinPartitions(xxhash64(*df.columns))
        salt = pmod(monotonically_increasing_id() + spark_partition_id(), SALT_COUNT)
        return sorted_rows.select(*df.columns, salt.alias(SALT))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``SALT`` value of its group."""
        return self.tag(df).select(
            *df.columns, explode(sequence(lit(0), col(SALT_COUNT) - 1)).alias(SALT)
        )

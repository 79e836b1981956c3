"""Salted joins for skewed keys, and Bloom filters that avoid shuffling text when few rows match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# One salt per bit of a long. Adaptive query execution further splits any salted partition that is still too large.
_NUM_SALTS = 64
# Maximum number of rows (two longs each) in a Bloom filter, regardless of input size.
_BLOOM_FILTER_WORDS = 2**20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def compute_salt(*columns: Column | str) -> Column:
    return pmod(F.hash(*columns), lit(_NUM_SALTS))


def aggregate_salt_mask(salt: Column) -> Column:
    """Aggregate a group's salt values into a bitmask."""
    return bit_or(_bit_mask(salt))


def explode_salt_mask(mask: Column) -> Column:
    """Explode a bitmask into one row per salt, so a group is replicated only for the salts it uses."""
    return explode(
        F.filter(lit(list(range(_NUM_SALTS))), lambda salt: bit_get(mask, salt) == 1)
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    having: Column | None = None,
    how: str = "inner",
    spread_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add group aggregates to each row like a window function, without sending a whole group to one task.

    The aggregates are computed first, then joined back on ``keys`` and a salt derived from ``spread_by``. Rows
    with a null key or whose group fails ``having`` are dropped, or get null aggregates if ``how`` is ``"left"``.
    """
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(salt_col, compute_salt(*spread_by))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(*keys).agg(
        aggregate_salt_mask(col(salt_col)).alias(salt_col), *agg_exprs
    )
    if having is not None:
        groups = groups.filter(having)
    return salted.join(
        groups.withColumn(salt_col, explode_salt_mask(col(salt_col))),
        [*keys, salt_col],
        how,
    ).drop(salt_col)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key, salting the join key with a hash of ``spread_by``."""
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(salt_col, compute_salt(*spread_by))
    lookup = table.join(
        salted.groupBy(*keys).agg(aggregate_salt_mask(col(salt_col)).alias(salt_col)),
        list(keys),
    )
    return salted.join(
        lookup.withColumn(salt_col, explode_salt_mask(col(salt_col))),
        [*keys, salt_col],
        how,
    ).drop(salt_col)


class BloomFilter:
    """A fixed-size Bloom filter for testing rows against a set of keys without shuffling them.

    There are no false negatives. The false positive rate is roughly the key count divided by the filter's 67
    million bits, so callers must still compare keys exactly. The key count affects only performance.
    """

    def __init__(self, keys: DataFrame) -> None:
        word_index, bit_index = _bitmap_position(keys.columns)
        self._words = keys.groupBy(word_index).agg(bit_or(_bit_mask(bit_index)))

    def mark(
        self, df: DataFrame, output_col: str, *key_cols: Column | str
    ) -> DataFrame:
        """Flag possible matches in ``output_col``. ``key_cols`` must have the same types as the filter's keys."""
        word_col = unique_column_name(df, "sieve_word")
        bits_col = unique_column_name(df, "sieve_bits")
        word_index, bit_index = _bitmap_position(key_cols)
        joined = df.join(
            broadcast(self._words.toDF(word_col, bits_col)),
            word_index == col(word_col),
            "left",
        )
        return joined.withColumn(
            output_col, bit_get(bits_col, bit_index).eqNullSafe(1)
        ).drop(word_col, bits_col)

    def split(
        self, df: DataFrame, *key_cols: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        match_col = unique_column_name(df, "passes")
        flagged = self.mark(df, match_col, *key_cols)
        return flagged.filter(col(match_col)).drop(match_col), flagged.filter(
            ~col(match_col)
        ).drop(match_col)


def split_by_id(docs: DataFrame, doc_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``doc_ids`` and rows whose id definitely is not."""
    doc_id = col("doc_id").cast("long")
    return BloomFilter(doc_ids.select(doc_id)).split(docs, doc_id)


def _bitmap_position(key_cols: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key_cols)
    return pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS)), pmod(
        key_hash, lit(64)
    ).cast("int")


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)

"""Reshape per-window values between wide (columns), long (rows) and nested (array) formats."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, get, inline, lit, struct

from tickloom.durations import Ladder

Label = TypeVar("Label", str, int)


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def build_struct_array(
    key: str,
    labels: Iterable[Label],
    fields_fn: Callable[[Label], Mapping[str, Column]],
) -> Column:
    """Build an array with one struct per label, containing the label as ``key`` plus ``fields_fn(label)``."""

    def build_struct(label: Label) -> Column:
        return struct(
            lit(label).alias(key),
            *(value.alias(name) for name, value in fields_fn(label).items()),
        )

    return array(*map(build_struct, labels))


def explode_by_label(
    key: str,
    labels: Iterable[Label],
    fields_fn: Callable[[Label], Mapping[str, Column]],
) -> Column:
    """Generate one row per label in a ``select``, with the label as ``key`` plus the ``fields_fn(label)`` columns."""
    return inline(build_struct_array(key, labels, fields_fn))


def explode_by_window(
    windows: Ladder, fields_fn: Callable[[str], Mapping[str, Column]]
) -> Column:
    return explode_by_label("window_name", windows.names, fields_fn)


def filter_window_entries(entries: Column | str, window: str) -> Column:
    """Return the entries of a message's array whose window label equals ``window``."""
    return F.filter(entries, lambda entry: entry["window"] == window)


def get_first_window_entry(entries: str, window: str) -> Column:
    """Return the first entry of a message's array whose window label equals ``window``, or null."""
    return get(
        entries, (array_position(col(entries)["window"], window) - 1).cast("int")
    )

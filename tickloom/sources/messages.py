"""JSON codecs for the messages exchanged between jobs, in both batch and streaming mode.

Decoders keep the envelope's columns, add typed fields and expose each message's timestamp as
``event_time``. Encoders return an envelope that can be written to any topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from tickloom.durations import (
    GRID_INTERVAL,
    MILLISECOND,
    STATS_ALLOWED_LATENESS,
    TICK_ALLOWED_LATENESS,
    Ladder,
    Micros,
)
from tickloom.functions.payloads import (
    parse_json_fields,
    to_json_object,
    with_json_fields,
)
from tickloom.functions.prices import is_finite, is_valid_price, is_valid_tick
from tickloom.functions.reshape import build_struct_array
from tickloom.functions.times import (
    MESSAGE_TIME_FORMAT,
    MICROSECOND_TIME_FORMAT,
    TICK_TIME_FORMAT,
    floor_time,
    is_on_grid,
    parse_timestamp_lenient,
    shift_time,
    strict_time,
    format_utc,
)

# Payload schemas for each message type.
_RESPONSE_SCHEMA = StructType().add("symbol", "string").add("price", VariantType())
TICK_PAYLOAD_SCHEMA = (
    StructType()
    .add("symbol", "string")
    .add("price", "double")
    .add("event_time", "string")
)
_LENIENT_TICK_PAYLOAD_SCHEMA = StructType([*TICK_PAYLOAD_SCHEMA]).add(
    "timestamp", "string"
)
_STATS_ENTRY_SCHEMA = (
    StructType()
    .add("window", "string")
    .add("avg_price", "double")
    .add("std_price", "double")
)
STATS_PAYLOAD_SCHEMA = (
    StructType()
    .add("timestamp", "string")
    .add("symbol", "string")
    .add("windows", ArrayType(_STATS_ENTRY_SCHEMA))
)
_SCORE_ENTRY_SCHEMA = StructType().add("window", "string").add("zscore_price", "double")
SCORES_PAYLOAD_SCHEMA = (
    StructType()
    .add("timestamp", "string")
    .add("symbol", "string")
    .add("zscores", ArrayType(_SCORE_ENTRY_SCHEMA))
)
HIGHER_WAIT_PAYLOAD_SCHEMA = (
    StructType()
    .add("timestamp", "string")
    .add("symbol", "string")
    .add("higher_window", "double")
)
LOWER_WAIT_PAYLOAD_SCHEMA = (
    StructType()
    .add("timestamp", "string")
    .add("symbol", "string")
    .add("lower_window", "double")
)

_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

# Encoded stats and score messages start with these two literals around a fixed-length timestamp.
_BEFORE_TIME = '{"timestamp":"'
_TIME_BYTES = 24
_BEFORE_SYMBOL = '","symbol":"'
_SYMBOL_START = len(_BEFORE_TIME) + _TIME_BYTES + len(_BEFORE_SYMBOL)
# Messages whose array starts beyond this offset fall back to full JSON parsing.
_HEADER_BYTES = 128


def _parse_number(variant: Column) -> Column:
    """Parse a JSON number or numeric string as a double."""
    text = variant.cast("string")
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def decode_responses(
    polls: DataFrame, grid_interval: Micros = GRID_INTERVAL
) -> DataFrame:
    """Decode valid price service responses into ticks, with the request time floored to the grid.

    A valid response has status 200, a symbol, and a finite price given as a number or a decimal
    string. Polls that were logged twice are not deduplicated.
    """
    responses = with_json_fields(
        polls.filter(col("status_code") == 200),
        "response_body",
        _RESPONSE_SCHEMA,
        price=_parse_number,
    )
    return responses.select(
        "poll_id",
        "symbol",
        "price",
        floor_time("polled_at", grid_interval).alias("event_time"),
        col("polled_at").alias("received_at"),
    ).filter(isnotnull("symbol") & is_finite("price"))


def _parse_tick_fields(messages: DataFrame) -> DataFrame:
    return with_json_fields(
        messages, "payload", TICK_PAYLOAD_SCHEMA, event_time=strict_time
    )


def judge_ticks(messages: DataFrame) -> DataFrame:
    """Parse every tick message and add a ``verdict`` column: its first validation failure, or ``ok``."""
    validation_status = (
        when(~col("is_object"), "malformed")
        .when(isnull("symbol"), "no_symbol")
        .when(isnull("price") | ~is_valid_price(), "bad_price")
        .when(isnull("event_time"), "bad_time")
        .otherwise("ok")
    )
    return (
        _parse_tick_fields(messages)
        .withColumn("verdict", validation_status)
        .drop("is_object")
    )


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode ticks that have a symbol, a finite positive price and a strictly formatted timestamp."""
    return (
        _parse_tick_fields(messages)
        .filter(is_valid_tick())
        .drop("is_object", "message_key", "payload")
    )


def decode_ticks_leniently(messages: DataFrame) -> DataFrame:
    """Decode ticks with any finite price and any ISO timestamp, with or without a symbol.

    Falls back to the ``timestamp`` field used by older producers when ``event_time`` is missing.
    """
    return (
        with_json_fields(messages, "payload", _LENIENT_TICK_PAYLOAD_SCHEMA)
        .withColumn(
            "event_time", parse_timestamp_lenient(coalesce("event_time", "timestamp"))
        )
        .filter(is_finite("price") & isnotnull("event_time"))
        .select("message_id", "symbol", "price", "event_time", "received_at")
    )


def _decode_list_messages(
    messages: DataFrame, schema: StructType, array_field: str
) -> DataFrame:
    return (
        with_json_fields(messages, "payload", schema, timestamp=strict_time)
        .filter(isnotnull(array_field))
        .select(
            "message_id",
            "received_at",
            "symbol",
            col("timestamp").alias("event_time"),
            array_field,
        )
    )


def decode_stats(messages: DataFrame) -> DataFrame:
    """Decode stats messages that have a ``windows`` array. ``event_time`` is the window end time."""
    return _decode_list_messages(messages, STATS_PAYLOAD_SCHEMA, "windows")


def _payload_substring(start: int, length: int | None = None) -> Column:
    return substr(
        "payload", lit(start + 1), None if length is None else lit(length)
    ).cast("string")


def _extract_header(array_field: str) -> Column:
    """Extract ``timestamp`` and ``symbol`` without JSON parsing, or null if the header isn't in the encoders' layout."""
    timestamp_end = len(_BEFORE_TIME) + _TIME_BYTES
    timestamp = _payload_substring(len(_BEFORE_TIME), _TIME_BYTES)
    remainder = _payload_substring(_SYMBOL_START, _HEADER_BYTES - _SYMBOL_START)
    symbol = substring_index(remainder, '"', 1)
    has_standard_layout = (
        (_payload_substring(0, len(_BEFORE_TIME)) == _BEFORE_TIME)
        & (_payload_substring(timestamp_end, len(_BEFORE_SYMBOL)) == _BEFORE_SYMBOL)
        & remainder.startswith(
            concat(try_validate_utf8(symbol), lit(f'","{array_field}":[{{'))
        )
        & ~(timestamp.contains('"') | timestamp.contains("\\") | symbol.contains("\\"))
    )
    return when(
        has_standard_layout,
        struct(timestamp.alias("timestamp"), symbol.alias("symbol")),
    )


def skim_stats(messages: DataFrame) -> DataFrame:
    """Extract ``symbol``, ``event_time`` and ``has_entries`` from stats messages, keeping the raw ``payload``.

    Most stats never match a tick, so parsing of standard-layout payloads is deferred to :func:`parse_stats_windows`.
    A malformed ``windows`` array in such a payload is only detected then.
    """
    header = col("heading")
    remainder = _payload_substring(_SYMBOL_START)
    # A later duplicate JSON key would override the header, and escape sequences could encode any key.
    may_override_header = (
        remainder.contains("\\")
        | remainder.contains("symbol")
        | remainder.contains("timestamp")
    )
    with_header = messages.withColumn(
        "heading",
        when(
            remainder.endswith("}]}") & ~may_override_header, _extract_header("windows")
        ),
    )
    with_fallback = with_header.withColumn(
        "unusual", when(header.isNull(), col("payload"))
    )
    fields = struct(
        coalesce(header["symbol"], "symbol").alias("symbol"),
        strict_time(coalesce(header["timestamp"], "timestamp")).alias("event_time"),
        (header.isNotNull() | (size("windows") > 0)).alias("has_entries"),
    )
    return (
        with_json_fields(with_fallback, "unusual", STATS_PAYLOAD_SCHEMA)
        .filter(header.isNotNull() | isnotnull("windows"))
        .select("message_id", "received_at", "payload", inline(array(fields)))
    )


def parse_stats_windows(payload: Column) -> Column:
    """Return the ``windows`` array of a stats payload, or null."""
    return parse_json_fields(payload, STATS_PAYLOAD_SCHEMA)["windows"]


def decode_scores(messages: DataFrame) -> DataFrame:
    """Decode score messages that have a ``zscores`` array."""
    return _decode_list_messages(messages, SCORES_PAYLOAD_SCHEMA, "zscores")


def decode_trusted(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the ``message_id`` and payload fields of messages from this module's encoders, without validation."""
    return messages.select(
        "message_id", inline(array(from_json(col("payload").cast("string"), schema)))
    )


def decode_trusted_instants(messages: DataFrame, array_field: str) -> DataFrame:
    """Like :func:`decode_trusted`, but return only ``symbol`` and ``event_time``, skipping the large ``array_field``."""
    parsed = from_json(col("payload").cast("string"), "timestamp string, symbol string")
    headers = messages.select(
        inline(array(coalesce(_extract_header(array_field), parsed)))
    )
    return headers.select(
        "symbol", col("timestamp").cast("timestamp_ltz").alias("event_time")
    )


def flatten_entries(decoded: DataFrame, array_field: str) -> DataFrame:
    """Explode an array into one row per entry, with its index as ``entry_no`` and its window as ``window_name``."""
    other_columns = decoded.drop(array_field).columns
    return (
        decoded.select(
            *other_columns, posexplode(array_field).alias("entry_no", "entry")
        )
        .select(*other_columns, "entry_no", "entry.*")
        .withColumnRenamed("window", "window_name")
    )


def _build_envelope(
    df: DataFrame, message_id: Column, due_at: Column, payload: Column
) -> DataFrame:
    return df.select(
        message_id.alias("message_id"),
        lit(0).alias("partition_no"),
        col("symbol").alias("message_key"),
        payload.cast("binary").alias("payload"),
        due_at.alias("received_at"),
    )


def encode_ticks(ticks: DataFrame, id_column: str) -> DataFrame:
    """Encode ticks as ``{symbol, price, event_time}`` messages, preserving ``received_at``."""
    formatted_time = format_utc("event_time", TICK_TIME_FORMAT)
    payload = to_json_object(
        symbol=col("symbol"), price=col("price"), event_time=formatted_time
    )
    return _build_envelope(ticks, col(id_column), col("received_at"), payload)


def _build_instant_envelope(df: DataFrame, delay: Micros, payload: Column) -> DataFrame:
    return _build_envelope(
        df, xxhash64("symbol", "event_time"), shift_time("event_time", delay), payload
    )


def encode_stats(stats: DataFrame, window_set: Ladder) -> DataFrame:
    """Encode one ``{timestamp, symbol, windows}`` message for each of a row's ``window_ends`` (microseconds).

    Serializing ``avg_<window>`` and ``std_<window>`` dominates the cost, so it is done once per input row.
    """
    windows = build_struct_array(
        "window",
        window_set.names,
        lambda name: {"avg_price": col(f"avg_{name}"), "std_price": col(f"std_{name}")},
    )
    payload_suffix = substr(
        to_json_object(symbol=col("symbol"), windows=windows), lit(2)
    )
    exploded = (
        stats.withColumn("shared_text", payload_suffix)
        .withColumn("end", explode("window_ends"))
        .withColumn("event_time", timestamp_micros("end"))
    )
    payload = concat(
        lit('{"timestamp":"'),
        format_utc("event_time", MESSAGE_TIME_FORMAT),
        lit('",'),
        "shared_text",
    )
    return _build_instant_envelope(exploded, TICK_ALLOWED_LATENESS, payload)


def encode_scores(scores: DataFrame) -> DataFrame:
    """Encode ``{timestamp, symbol, zscores}`` messages from one row per symbol and event time."""
    formatted_time = format_utc("event_time", MESSAGE_TIME_FORMAT)
    payload = to_json_object(
        timestamp=formatted_time, symbol=col("symbol"), zscores=col("zscores")
    )
    return _build_instant_envelope(scores, STATS_ALLOWED_LATENESS, payload)


def encode_waits(waits: DataFrame, field: str, delay: Micros) -> DataFrame:
    """Encode ``{timestamp, symbol, <field>}`` messages, preserving each tick's ID and timestamp precision."""
    formatted_time = when(
        is_on_grid("event_time", MILLISECOND),
        format_utc("event_time", MESSAGE_TIME_FORMAT),
    ).otherwise(format_utc("event_time", MICROSECOND_TIME_FORMAT))
    payload = to_json_object(
        timestamp=formatted_time, symbol=col("symbol"), **{field: col(field)}
    )
    return _build_envelope(
        waits, col("message_id"), shift_time("event_time", delay), payload
    )

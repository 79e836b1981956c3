"""Profile the fields and JSON types observed in a topic, regardless of its declared schema."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_LIST_TYPE = pa.list_(
    pa.struct({"field_path": pa.string(), "json_type": pa.string()})
)


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Compute the message count and first and last arrival times per ``topic``, ``field_path`` and ``json_type``.

    Paths look like ``$.windows[].avg_price``. A payload that is not a single UTF-8 JSON object is
    reported only under the path ``$``, with type ``unreadable``.
    """

    def extract_batch_fields(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(
            parse_int=float, parse_constant=_reject_json_constant
        )
        for batch in batches:
            fields = [
                _extract_fields(decoder, payload)
                for payload in batch["payload"].to_pylist()
            ]
            yield batch.drop_columns("payload").append_column(
                "fields", pa.array(fields, _FIELD_LIST_TYPE)
            )

    schema = "topic string, received_at timestamp_ltz, fields array<struct<field_path: string, json_type: string>>"
    return (
        messages.select("topic", "received_at", "payload")
        .mapInArrow(extract_batch_fields, schema)
        .select("topic", "received_at", inline("fields"))
        .groupBy("topic", "field_path", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


def _extract_fields(
    decoder: json.JSONDecoder, payload: bytes | None
) -> list[tuple[bytes, str]]:
    try:
        document = decoder.decode((payload or b"").decode())
    except (ValueError, RecursionError):
        document = None
    if not isinstance(document, dict):
        return [(b"$", "unreadable")]
    fields, stack = set(), [("$", document)]
    while stack:
        path, value = stack.pop()
        fields.add((path.encode(errors="replace"), _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return list(fields)

"""Tests for message validation and serialization. The invalid payloads are synthetic."""

import json

from tests.tables import (
    build_archive_rows,
    timestamp_at,
    build_message_rows,
    collect_sorted_rows,
    build_stats_message,
    build_tick_message,
    write_tables,
)
from tickloom.durations import Ladder
from tickloom.plans.ingest import jobs as ingest
from tickloom.plans.ingest.queries import tick_archive_replay
from tickloom.sources import messages
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import jobs as live
from tickloom.streaming.running import Run, Until, run_stages

# Suffixes that try to close a JSON wrapper around the payload, and prefixes that add duplicate keys.
INJECTION_SUFFIXES = [
    ",null]}",
    ",1]} garbage",
    ',null],"x":[1',
    ",{}]}",
    '],"objects":[{}',
]
DUPLICATE_KEY_PREFIXES = [
    '{"x": 1, "x": {"y": 1, "y": 2}, ',
    '{"symbol": 7, "price": "none", "windows": 1, "zscores": {}, ',
]


def build_tick_json(symbol='"A"', price="1.5", time='"2031-03-09T00:00:01.000Z"'):
    return f'{{"symbol": {symbol}, "price": {price}, "event_time": {time}}}'


PAYLOADS_BY_VERDICT = {
    "ok": [
        build_tick_json(),
        f" {build_tick_json()}\n",
        *(
            prefix + build_tick_json(symbol)[1:]
            for symbol in ('"A"', '"1000"')
            for prefix in DUPLICATE_KEY_PREFIXES
        ),
        *(
            build_tick_json(symbol=symbol)
            for symbol in ('""', '"12"', '"true"', '"{"', r'"\u00c9"')
        ),
        *(
            build_tick_json(price=price)
            for price in ("7", "1E-300", "123456789012345678901234567890")
        ),
        *(
            build_tick_json(time=f'"{time}"')
            for time in (
                "2031-03-09T09:00:01.000+09:00",
                "2031-03-08T20:30:01.000-03:30",
            )
        ),
    ],
    "malformed": [
        *(None, "", "null", "17", b'{"symbol": "\xff"}'),
        *(
            build_tick_json()[:-1],
            f"[{build_tick_json()}]",
            f"{build_tick_json()} x",
            f"{build_tick_json()},{build_tick_json()}",
        ),
        *(
            build_tick_json() + suffix
            for suffix in ("}", "]", "]}", '],"more":[', build_tick_json())
        ),
        build_tick_json().replace('"', "'"),
        build_tick_json(price="NaN"),
        *(
            build_tick_json(symbol) + suffix
            for symbol in ('"A"', '"1000"')
            for suffix in INJECTION_SUFFIXES
        ),
    ],
    "no_symbol": [
        "{}",
        '{"Symbol": "A"}',
        *(build_tick_json(symbol=symbol) for symbol in ("null", "12", "true", '["A"]')),
    ],
    "bad_price": [
        build_tick_json(price=price)
        for price in ("0", "-1", '"1.5"', '"Infinity"', "true", "null", "1e999")
    ],
    "bad_time": [
        build_tick_json(time=json.dumps(time))
        for time in (
            *(
                None,
                1930780801000,
                "2031-03-09T00:00:01Z",
                "2031-03-09T00:00:01.000",
                "2031-03-09T00:00:01.000000Z",
            ),
            *(
                "2031-03-09 00:00:01.000Z",
                "2031-02-29T00:00:01.000Z",
                "2031-03-09T24:00:01.000Z",
            ),
            *("2031-03-09T00:00:01.000+25:00", "2031-03-09T00:00:01.000Z\n"),
        )
    ],
}


def read_topic_messages(topic, spark):
    return [
        (key, payload.decode())
        for key, payload in collect_sorted_rows(
            topic.read(spark), "message_key", "payload"
        )
    ]


def test_tick_validation_reports_first_failed_check(spark, tmp_path):
    cases = [
        (payload, verdict)
        for verdict, payloads in PAYLOADS_BY_VERDICT.items()
        for payload in payloads
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            tick_messages=build_message_rows([(0, payload) for payload, _ in cases]),
        ),
    )
    validated_rows = collect_sorted_rows(
        messages.judge_ticks(tables.tick_topic.read(spark)),
        "message_id",
        "verdict",
        "event_time",
    )
    assert [
        (cases[message_id][0], verdict) for message_id, verdict, _ in validated_rows
    ] == cases
    assert {time for _, verdict, time in validated_rows if verdict == "ok"} == {
        timestamp_at(1)
    }


def test_poll_stats_and_score_decoders_reject_injection_and_keep_last_duplicate_key(
    spark, tmp_path
):
    def build_payload(symbol):
        entries = '[{"window": 5, "window": "1m"}]'
        return f'{{"symbol": {json.dumps(symbol)}, "price": "2", "windows": {entries}, "zscores": {entries}}}'

    symbols = ["1000", "A", '["\\']
    payloads = [
        prefix + build_payload(symbol)[1:]
        for symbol in symbols
        for prefix in DUPLICATE_KEY_PREFIXES
    ]
    payloads += [
        build_payload(symbol) + suffix
        for symbol in symbols
        for suffix in INJECTION_SUFFIXES
    ]
    polls = [
        (poll_id, "A", timestamp_at(0), 200, 5, body)
        for poll_id, body in enumerate(payloads)
    ]
    message_rows = build_message_rows([(0, body) for body in payloads])
    tables = Tables(
        spark,
        write_tables(tmp_path, poll_responses=polls, moving_messages=message_rows),
    )

    ticks_df = messages.decode_responses(tables.polls.read(spark))
    assert collect_sorted_rows(ticks_df, "symbol", "price") == [
        (symbol, 2.0) for symbol in sorted(symbols * 2)
    ]
    for decode, array_column in (
        (messages.decode_stats, "windows"),
        (messages.decode_scores, "zscores"),
    ):
        decoded_df = decode(tables.stats_topic.read(spark))
        assert collect_sorted_rows(decoded_df, "symbol", f"{array_column}.window") == [
            (symbol, ["1m"]) for symbol in sorted(symbols * 2)
        ]


def test_field_type_mismatch_does_not_affect_other_entries(spark, tmp_path):
    windows = [
        {"window": "1m", "avg_price": "2", "std_price": 3},
        None,
        5,
        {"window": 30, "avg_price": 1e-9},
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            moving_messages=build_message_rows([build_stats_message("A", 0, windows)]),
        ),
    )
    entries_df = messages.flatten_entries(tables.published_stats(), "windows")
    assert collect_sorted_rows(
        entries_df, "entry_no", "window_name", "avg_price", "std_price"
    ) == [
        (0, "1m", None, 3.0),
        (1, None, None, None),
        (2, None, None, None),
        (3, None, 1e-9, None),
    ]


def test_archived_ticks_round_trip_through_json(spark, tmp_path):
    ticks = [
        ('É"\\\n😀 ', 1.199, 0.1 + 0.2),
        ("", -0.001, 5e-324),
        ("12", 2, -1.7976931348623157e308),
        ("A", None, 0.0),
    ]
    invalid_ticks = [
        (None, 1, 1.0),
        ("A", 1, None),
        ("A", 1, float("nan")),
        ("A", 1, float("inf")),
    ]
    tables_dir = write_tables(
        tmp_path / "tables", price_ticks=build_archive_rows(ticks + invalid_ticks)
    )
    expected_times = [
        "2031-03-09T00:00:01.100+00:00",
        "2031-03-08T23:59:59.900+00:00",
        "2031-03-09T00:00:02.000+00:00",
        None,
    ]

    replayed_rows = collect_sorted_rows(tick_archive_replay(spark, tables_dir))
    for (symbol, _, price), time, (_, key, time_text, payload) in zip(
        ticks, expected_times, replayed_rows, strict=True
    ):
        assert (key, time_text) == (symbol, time)
        assert json.loads(payload) == {"symbol": symbol, "price": price} | (
            {"event_time": time} if time else {}
        )

    topic = FolderTopic(str(tmp_path / "topic"))
    ingest.republish_archive(spark, Tables(spark, tables_dir).archive, topic)
    assert collect_sorted_rows(
        messages.decode_ticks(topic.read(spark)), "symbol", "price", "event_time"
    ) == [
        ("", 5e-324, timestamp_at(-0.1)),
        (ticks[0][0], 0.1 + 0.2, timestamp_at(1.1)),
    ]


def test_live_messages_are_keyed_use_utc_and_omit_nulls(spark, tmp_path):
    tick_rows = build_message_rows(
        [
            build_tick_message("A", 0, 2.0),
            build_tick_message("A", 0.1, 4.0),
            build_tick_message("A", 0.2, 3.0),
        ]
    )
    tick_topic = Tables(
        spark, write_tables(tmp_path / "tables", tick_messages=tick_rows)
    ).tick_topic
    stats_topic, score_topic, higher_topic, lower_topic = (
        FolderTopic(str(tmp_path / name)) for name in ("stats", "scores", "up", "down")
    )
    run = Run(spark, str(tmp_path / "checkpoint"), Until.DRAINED)
    run_stages(
        live.publish_moving_stats(
            run.part("stats"), tick_topic, stats_topic, Ladder.parse("100ms,1s")
        )
    )
    run_stages(
        live.publish_scores(run.part("scores"), tick_topic, stats_topic, score_topic)
    )
    run_stages(
        live.publish_next_moves(
            run.part("moves"), tick_topic, higher_topic, lower_topic
        )
    )

    def build_expected_message(millis, fields_json):
        return (
            "A",
            f'{{"timestamp":"2031-03-09T00:00:00.{millis}Z","symbol":"A",{fields_json}}}',
        )

    windows = '{"window":"100ms","avg_price":4.0},{"window":"1s","avg_price":3.0,"std_price":1.4142135623730951}'
    assert read_topic_messages(stats_topic, spark)[1] == build_expected_message(
        200, f'"windows":[{windows}]'
    )
    assert read_topic_messages(score_topic, spark) == [
        build_expected_message(100, '"zscores":[{"window":"100ms"},{"window":"1s"}]'),
        build_expected_message(
            200, '"zscores":[{"window":"100ms"},{"window":"1s","zscore_price":0.0}]'
        ),
    ]
    assert read_topic_messages(higher_topic, spark)[1] == build_expected_message(
        100, '"higher_window":20.0'
    )
    assert read_topic_messages(lower_topic, spark)[1] == build_expected_message(
        100, '"lower_window":0.1'
    )

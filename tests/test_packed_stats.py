"""Tests for statistics buffered in state as unparsed payloads, grouped by period, until joined with ticks."""

import json
from dataclasses import replace

from pyspark.sql.functions import col, size

from tests.tables import (
    timestamp_at,
    build_message_rows,
    collect_sorted_rows,
    build_stats_message,
    build_tick_message,
    write_rows,
)
from tickloom.session import settings
from tickloom.sources import messages
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import jobs
from tickloom.streaming.running import Run, Until, run_stages


def create_topic(topic_dir, records):
    write_rows(topic_dir / "0.parquet", "tick_messages", build_message_rows(records))
    return FolderTopic(str(topic_dir))


def build_stats_json(
    symbol='"A"',
    entries='{"window":"1m","avg_price":2.0}',
    tail="",
    time="2031-03-09T00:00:00.000Z",
):
    return f'{{"timestamp":"{time}","symbol":{symbol},"windows":[{entries}]{tail}}}'


def test_stats_use_one_state_row_per_period_and_join_to_matching_ticks(spark, tmp_path):
    slots = (0, 49, 50, 599)
    tick_topic = create_topic(
        tmp_path / "ticks",
        [build_tick_message("A", slot / 10, 1000.0) for slot in (*slots, 600)],
    )
    stats_messages = [
        build_stats_message(
            "A", n / 10, [{"window": "1m", "avg_price": n, "std_price": 1}]
        )
        for n in range(600)
    ]
    stats_topic = create_topic(tmp_path / "stats", stats_messages)
    sink = FolderTopic(str(tmp_path / "scores"))
    run = Run(spark, str(tmp_path / "checkpoint"), Until.CAUGHT_UP)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        query = jobs.publish_scores(run, tick_topic, stats_topic, sink)[0].start()
        query.awaitTermination()
        assert (
            sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
            == 5 + 12
        )
        run_stages(
            jobs.publish_scores(
                replace(run, until=Until.DRAINED), tick_topic, stats_topic, sink
            )
        )
    scores_df = messages.flatten_entries(
        messages.decode_scores(sink.read(spark)), "zscores"
    )
    assert collect_sorted_rows(scores_df, "event_time", "zscore_price") == [
        (timestamp_at(slot / 10), 1000.0 - slot) for slot in slots
    ]


def test_deferred_parsing_matches_full_decoding(spark, tmp_path):
    # All of these payloads, including the malformed ones, are synthetic.
    payloads = [
        *(
            build_stats_json(symbol)
            for symbol in (
                '"A"',
                '""',
                '"\u00e9"',
                r'"\u0042"',
                r'"a\"b"',
                f'"{"L" * 250}"',
                "12",
                "null",
            )
        ),
        *(
            build_stats_json(time=time)
            for time in ("2031-02-30T00:00:00.000Z", "2031-03-09T01:00:00.000+01:00")
        ),
        *(
            build_stats_json(entries=entries)
            for entries in ("", "{}", '{"window":5,"avg_price":"2"}', '{"window":}')
        ),
        build_stats_json(tail=',"symbol":"B","more":[{}]'),
        build_stats_json(tail=r',"\u0073ymbol":"C","more":[{}]'),
        build_stats_json(tail=',"timestamp":"2031-03-09T00:00:07.000Z","more":[{}]'),
        build_stats_json(tail=',"windows":[{"window":"5m"}]'),
        build_stats_json(tail=',"windows":[],"more":[{}]'),
        build_stats_json()[:-1],
        build_stats_json() * 2,
        build_stats_json().encode().replace(b'"A"', b'"\xff"'),
        build_stats_json().encode().replace(b"1m", b"\xff"),
        "",
        None,
    ]
    raw_df = create_topic(tmp_path, [(0, payload) for payload in payloads]).read(spark)
    deferred_df = messages.skim_stats(raw_df).filter("has_entries")
    deferred_df = deferred_df.withColumn(
        "windows", messages.parse_stats_windows(col("payload"))
    )
    actual, expected = (
        collect_sorted_rows(
            stats_df.filter(size("windows") > 0),
            "message_id",
            "symbol",
            "event_time",
            "windows",
        )
        for stats_df in (deferred_df, messages.decode_stats(raw_df))
    )
    assert actual == expected
    assert len(actual) == 16


def test_decodes_symbol_and_timestamp_for_edge_case_symbols(spark, tmp_path):
    symbols = ["A", "", "\u00e9", 'a","windows":[{', "\\", "L" * 250]
    topic = create_topic(
        tmp_path,
        [
            (0, build_stats_json(json.dumps(symbol, ensure_ascii=False)))
            for symbol in symbols
        ],
    )
    event_keys_df = messages.decode_trusted_instants(topic.read(spark), "windows")
    assert collect_sorted_rows(event_keys_df) == [
        (symbol, timestamp_at(0)) for symbol in sorted(symbols)
    ]

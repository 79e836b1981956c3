"""Generate small test tables with a high proportion of edge cases.

All data is synthetic, including the malformed payloads.
"""

import json
import random

from tests.tables import (
    WINDOWS,
    build_archive_rows,
    timestamp_at,
    build_message_rows,
    build_score_message,
    build_stats_message,
    iso_timestamp_at,
    build_tick_message,
    write_tables,
)

NAN, INF = float("nan"), float("inf")
PRE_EPOCH_SECONDS = -62 * 365 * 86_400
FAR_FUTURE_SECONDS = 7_000 * 365 * 86_400

# Time steps that place ticks on, just inside and just outside window and horizon boundaries.
EDGE_STEPS = [
    0,
    0,
    0.000001,
    0.0005,
    0.1,
    0.1,
    1,
    1,
    1,
    1,
    10,
    19.999999,
    20,
    20.000001,
    29.9,
    30,
    30.000001,
    60,
]
DELAYS = [0.05] * 8 + [1, 4, 9.999, 10, 10.000001, 45, -0.5]


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    ticks = _generate_ticks(rng)
    return write_tables(
        output_dir,
        price_ticks=build_archive_rows(
            rng.sample(ticks + _invalid_ticks(), len(ticks) + len(_invalid_ticks()))
        ),
        poll_responses=_generate_polls(rng, ticks),
        tick_messages=build_message_rows(_build_tick_messages(ticks)),
        moving_messages=build_message_rows(_generate_stats_messages(rng, ticks)),
        zscore_messages=build_message_rows(_generate_score_messages(rng)),
        zscore_rows=_generate_stored_scores(rng),
        events=_generate_events(rng),
    )


def _generate_times(rng, start, steps, count):
    times = [start]
    while len(times) < count:
        times.append(round(times[-1] + rng.choice(steps), 6))
    return times


def _generate_ticks(rng):
    def build_series(symbol, times, price_fn):
        return [
            (symbol, time, price_fn(i), rng.choice(DELAYS))
            for i, time in enumerate(times)
        ]

    def make_noise_fn(base_price, step):
        return lambda _: round(base_price + step * rng.randint(-4, 4), 12)

    def get_spiky_price(i):
        return {20: 1e12, 45: 900.0, 46: 60.0, 47: 1.0}.get(i, 20 + rng.random())

    return [
        *build_series(
            "EDGES",
            _generate_times(rng, -900, EDGE_STEPS, 160),
            make_noise_fn(100, 0.03),
        ),
        *build_series(
            "edges",
            _generate_times(rng, -5400, [0.1, 1, 1, 1, 300, 900, 1800, 3600], 40),
            make_noise_fn(83_000, 0.01),
        ),
        *build_series(
            "EDGES ", _generate_times(rng, -20, [1], 40), make_noise_fn(7e-8, 1e-9)
        ),
        *build_series(
            "",
            _generate_times(rng, -70, [0, 2, 2, 30], 40),
            lambda i: 0.1 if i != 25 else 0.3,
        ),
        *build_series("SPIKÉ", _generate_times(rng, 10, [1, 2], 90), get_spiky_price),
        *build_series(
            "RALLY", _generate_times(rng, -2000, [18, 20], 320), lambda i: 50.0 + i
        ),
        *build_series(
            "PILE",
            [3.0] * 60 + [3.05] * 50 + _generate_times(rng, -4, [0.5], 30),
            make_noise_fn(10, 0.01),
        ),
        *build_series(
            "DENSE",
            _generate_times(rng, -2, [0.000007, 0.000731, 0.043], 200),
            make_noise_fn(10, 0.002),
        ),
        *build_series(
            "OLD",
            _generate_times(rng, PRE_EPOCH_SECONDS - 0.05, [0.03, 1, 7], 20),
            make_noise_fn(3, 0.5),
        ),
        ("ONCE", 12.3, 5.0, 0.05),
        ("AHEAD", 2400, 8.0, -3000),
        ("AHEAD", 2400, 8.0, 10),
        ("AHEAD", 2401, 9.0, 0.05),
    ]


def _invalid_ticks():
    return [
        (None, 1, 5.0),
        ("EDGES", None, 5.0),
        *(("EDGES", 2, price) for price in (None, 0.0, -1.0, NAN, INF, -INF)),
    ]


def _sent(ticks):
    return [tick for tick in ticks if tick[0] != "RALLY"]


def _build_tick_messages(ticks):
    edge_times = [
        "2031-03-09T00:00:05",
        "2031-03-09T00:00:05.123456Z",
        "2031-03-09T09:00:06.000+09:00",
        "soon",
        17,
    ]
    time_fields = ("event_time", "timestamp")
    edge_prices = (0, -2.5, "100.1", True, None, 101)
    edge_symbols = (None, None, 12)
    edge_payloads = [
        *(
            {"symbol": "EDGES", "price": 100.5, name: time}
            for time in edge_times
            for name in time_fields
        ),
        *(
            {"symbol": "EDGES", "price": price, "event_time": iso_timestamp_at(4)}
            for price in edge_prices
        ),
        *(
            {"symbol": symbol, "price": 1.5 + n, "event_time": iso_timestamp_at(4 + n)}
            for n, symbol in enumerate(edge_symbols)
        ),
        {
            "symbol": "EDGES",
            "price": 100.5,
            "event_time": "2031-02-30T00:00:00.000Z",
            "timestamp": iso_timestamp_at(5),
        },
    ]
    malformed = [
        None,
        "",
        "ping",
        b"\xff\xfe{",
        '{"symbol": "EDGES", "price": 1',
        "[]",
        "{}",
    ]
    future_ticks = [
        ("EDGES", FAR_FUTURE_SECONDS + second, 3.0 + second, -FAR_FUTURE_SECONDS)
        for second in range(3)
    ]
    return [build_tick_message(*tick) for tick in _sent(ticks) + future_ticks] + [
        (7, payload) for payload in edge_payloads + malformed
    ]


def _generate_stats_messages(rng, ticks):
    def build_window_stats(window, price):
        stats = {
            "window": window,
            "avg_price": price * rng.choice([1, 1.00005, 1.01]),
            "std_price": price / 50,
        }
        variants = [
            stats | override
            for override in ({"std_price": 0}, {"window": "2h"}, {"avg_price": "1"})
        ]
        return rng.choice([stats] * 12 + [None, {"window": window}, *variants])

    messages = [
        (0, "{"),
        (0, {"symbol": "EDGES", "windows": None}),
        (0, {"timestamp": "soon", "windows": [{}]}),
    ]
    for symbol, time, price, _ in rng.sample(_sent(ticks), 170):
        windows = [
            build_window_stats(window, price)
            for window in rng.choices(WINDOWS, k=rng.choice([0, 2, 6, 6]))
        ]
        time_offset = rng.choice([0, 0, 0, 0.1, 10, 10.001])
        delay = rng.choice([10.5, 10.5, 20, 20.001])
        messages.append(
            build_stats_message(symbol, round(time - time_offset, 3), windows, delay)
        )
    return messages


def _generate_score(rng):
    return rng.choice(
        [0.0, None, 2.0, -2.0, 3.0, -3.0, 4e9, *(rng.gauss(0, 3) for _ in range(12))]
    )


def _generate_score_messages(rng):
    incomplete = [
        None,
        {"zscores": [{"window": "1m", "zscore_price": 5}, None]},
        {"symbol": "A", "zscores": 3},
    ]
    messages = [(0, payload) for payload in incomplete]
    messages.append(
        build_score_message("A", FAR_FUTURE_SECONDS, [("1m", 4.0)], -FAR_FUTURE_SECONDS)
    )
    for symbol in ("A", "a", ""):
        for time in _generate_times(rng, -100, [0, 1, 29, 30, 59.999, 60], 40):
            scores = [
                (window, _generate_score(rng))
                for window in [*WINDOWS, *rng.choices([*WINDOWS, "1M", None], k=2)]
            ]
            messages.append(
                build_score_message(
                    symbol, time, scores, rng.choice([20.5, 20.5, 25, 30, 30.001])
                )
            )
    return messages


def _generate_stored_scores(rng):
    rows = [
        (None, "A", "1m", 9.0),
        (timestamp_at(0), None, "1m", 9.0),
        (timestamp_at(0), "A", "", 1.0),
        (timestamp_at(0), "A", "a/b=" * 80, 1.0),
    ]
    for symbol in ("A", "a", "", "B", "C", "D"):
        for time in _generate_times(rng, -100, [0, 1, 1, 29, 30, 30.000001], 30):
            for window in [*WINDOWS, "2h"]:
                score = (
                    rng.choice([NAN, INF])
                    if rng.random() < 0.03
                    else _generate_score(rng)
                )
                rows += [
                    (
                        timestamp_at(time),
                        symbol,
                        window,
                        3.5 if symbol == "D" else score,
                    )
                ] * rng.choice([0, *[1] * 12, 2])
    return rows


def _generate_polls(rng, ticks):
    rows = []
    for poll_id, (symbol, time, price, _) in enumerate(_sent(ticks)):
        edge_prices = [
            price,
            f" {price} ",
            f"+{price:.15e}",
            "1,5",
            "NaN",
            "1e999",
            "0",
            "1d",
        ]
        payload = json.dumps(
            {"symbol": symbol, "price": rng.choice([repr(price)] * 12 + edge_prices)}
        )
        status = rng.choice([200] * 15 + [429, None])
        body = rng.choice([payload] * 30 + ['{"price":"1"}', "<html>", None])
        latency = status and rng.randint(5, 90)
        rows += [
            (poll_id, symbol.upper(), timestamp_at(time), status, latency, body)
        ] * rng.choice([1] * 9 + [2])
    return rows


def _generate_events(rng):
    steps = [
        0,
        0.000001,
        0.0005,
        200,
        1799.999999,
        1800,
        1800.000001,
        3600,
        3600.000001,
        21_600,
    ]
    times_by_type = {
        "sparse": _generate_times(rng, -90_000, steps, 120),
        "busy": _generate_times(rng, -400, [0.000003, 0.9, 45.000017], 300),
    }
    values = [0.0, NAN, None, *[1.1, 2.2, 3.3, 4.4] * 5]
    rows = [
        (
            rng.randint(0, 200),
            timestamp_at(time).replace(tzinfo=None),
            event_type,
            rng.choice(values),
        )
        for event_type in times_by_type
        for time in times_by_type[event_type]
    ]
    duplicates = [*rows[:10], *[(1, rows[-1][1], "busy", 2.2)] * 50]
    return [*rows, *duplicates, (1, None, "busy", 1.0), (1, rows[0][1], None, 1.0)]

"""Synthetic market data covering the edge cases the schemas allow, with deliberately corrupted messages and cells.

The data is skewed: one series holds over a third of the candles, one candle a third of the messages, and one key a
third of the requests. Rows are duplicated and shuffled, and include nulls, gaps, late updates and extreme values.
"""

import json
import math
from pathlib import Path
from random import Random

from tests.builders import (
    MINUTE,
    to_decimal,
    make_candle,
    compact,
    to_timestamp,
    make_kline_message,
    make_feed_record,
    write_tables,
)

# Shortly before the daylight saving time transition in New York on 2024-03-10.
FEED_START = 1_710_052_200_000

_INTERVAL_MS = {"1s": 1_000, "5m": 5 * MINUTE, "30m": 30 * MINUTE, "1h": 60 * MINUTE}

# Symbol, level, price, number of archived candles, number of candles in the feed.
_SERIES_SPECS = [
    ("ZELQOR", "1m", 100, 700, 130),
    ("ZELQOR", "5m", 100, 60, 26),
    ("ZELQOR", "30m", 100, 40, 4),
    ("ZELQOR", "1h", 100, 5, 2),
    ("ZELQOR", "1s", 100, 45, 0),
    ("ZELQORB", "1m", 0.000002, 120, 50),
    ("zelqor ", "1m", 9_000_000, 110, 45),
    ('É;"x",\n\U0001f600', "1m", 3, 90, 45),
    ("É", "1m", -40, 70, 0),
    ("￮", "1m", 7, 80, 0),
    ("FLAT", "1m", 5, 75, 45),
    ("FLAT", "1M", 5, 3, 3),
    ("NEW", "01m", 1, 0, 42),
    ("ONE", "tick", 1, 1, 1),
]


def _generate_random_walk(
    rng: Random, symbol: str, level: str, price: float, offsets: range
) -> list[dict]:
    interval_ms = _INTERVAL_MS.get(level, MINUTE)
    rows = []
    for offset in offsets:
        start = FEED_START // interval_ms * interval_ms + offset * interval_ms
        market_move = Random(start).gauss(0, 1) + math.sin(start / MINUTE / 9)
        is_flat = symbol == "FLAT" or -60 < offset < -40
        close = (
            price
            if is_flat
            else price * (1 + 0.004 * (market_move + rng.gauss(0, 0.5)))
        )
        start += 7_000 * (rng.random() < 0.01)
        volume = to_decimal(
            round(rng.lognormvariate(2, 1.2), 3) * rng.choice([1] * 30 + [0, -1])
        )
        prices = (
            rng.choice([(price, close)] * 150 + [(0, 0), (price, 0)])
            if symbol == "￮"
            else (price, close)
        )
        row = make_candle(
            0,
            *prices,
            symbol=symbol,
            kline_level=level,
            start_time=start,
            end_time=start + interval_ms - 1,
        )
        row |= {
            "volume": volume,
            "quote_volume": to_decimal(volume * 3),
            "closed": rng.random() > 0.03,
        }
        row["high"] += to_decimal(abs(price) * rng.uniform(-0.0001, 0.003))
        price = close
        if rng.random() > 0.02 or len(offsets) < 5:
            rows.append(row)
    return rows


def _generate_candle_versions(rng: Random, rows: list[dict]) -> list[dict]:
    """Generate in-progress, final and correction versions of each candle, roughly in time order."""
    timed_versions = []
    for row in rows:
        versions = [row | {"closed": False} for _ in range(rng.choice([0, 0, 1, 2]))]
        versions += [
            row,
            *(row | {"closed": rng.random() < 0.7} for _ in range(rng.random() < 0.08)),
        ]
        for index, version in enumerate(versions):
            if version is not row and row["symbol"] != "FLAT" and rng.random() < 0.8:
                version["close"] = to_decimal(
                    float(row["close"]) * rng.uniform(0.99, 1.01)
                )
            delay = 5 * MINUTE * (rng.random() < 0.02)
            timed_versions.append((row["end_time"] + index + delay, version))
    return [
        version | {"sent": sent_ms}
        for sent_ms, version in sorted(timed_versions, key=lambda pair: pair[0])
    ]


def _serialize_random_format(rng: Random, row: dict) -> str | None:
    message = make_kline_message(row)
    if rng.random() < 0.88:
        return compact(message)
    kline = message["k"]
    return rng.choice(
        [
            json.dumps(message, indent=1),
            json.dumps(
                {
                    "k": dict(reversed(kline.items())),
                    "s": message["s"],
                    "e": "kline",
                    "x": {"k": [1, None]},
                }
            ),
            compact(message | {"k": kline | {"L": 7, "V": "1.5", "Q": None}}),
            compact(message)[:-9],
            compact([message]),
            compact(message | {"e": "trade"}),
            compact(message | {"e": 5}),
            compact(message | {"k": compact(kline)}),
            compact(message | {"k": kline | {"c": 1.5}}),
            compact(message | {"k": kline | {"t": str(kline["t"])}}),
            "",
            None,
        ]
    )


def _generate_feed_records(rng: Random, rows: list[dict]) -> list[dict]:
    versions = _generate_candle_versions(rng, rows)
    hot_index = [
        index
        for index, row in enumerate(versions)
        if (row["symbol"], row["kline_level"]) == ("ZELQOR", "1m")
    ][150]
    hot_candle = versions[hot_index]
    versions[hot_index:hot_index] = [
        hot_candle
        | {"close": to_decimal(float(hot_candle["close"]) * rng.uniform(0.9, 1.1))}
        for _ in range(350)
    ]
    records = []
    for index, row in enumerate(versions):
        received_at = (
            to_timestamp(row["sent"] + rng.choice([0, 0, 30_000, -2_000.5]))
            if rng.random() > 0.03
            else None
        )
        topic = rng.choice(["feed.a"] * 5 + ["feed.b", "feed.b ", "feed.c"])
        # Sequence numbers range from negative values to values too large for a double to represent exactly.
        seq = (index - 100) * (2**50 + 1)
        records.append(
            make_feed_record(
                seq,
                _serialize_random_format(rng, row),
                topic=topic,
                received_at=received_at,
            )
        )
    return records


def _generate_archive_writes(rng: Random, rows: list[dict]) -> list[dict]:
    before_1970 = [
        make_candle(0, 5, 5 + n % 3, symbol="OLD", start_time=n * MINUTE)
        for n in range(-40, 3)
    ]
    after_9999 = [
        make_candle(
            0,
            "9999999999.99999999",
            "0.00000001",
            symbol="",
            start_time=253_402_300_800_000,
        )
    ]
    writes = [
        row | {"seq": 3 * seq}
        for seq, row in enumerate(
            _generate_candle_versions(rng, rows) + before_1970 + after_9999
        )
    ]
    for row in rng.sample(writes, len(writes) // 20):
        row[rng.choice(["high", "low", "volume", "quote_volume", "closed"])] = None
    return writes


def _format_candle_key(row: dict, hour_format: str = "%H") -> str:
    return f"{row['symbol']};{to_timestamp(row['start_time']):%Y-%m-%d {hour_format}:%M:%S} UTC"


def _generate_lookup_requests(rng: Random, rows: list[dict]) -> list[dict]:
    times = [
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:60",
        "1969-12-31 23:59:59",
    ]
    times += [
        "1970-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "2024-03-10 02:30:00",
        "2024-3-10 02:30:00",
    ]
    edge_case_keys = [
        None,
        "",
        ";2024-03-10 02:30:00 UTC",
        f"{_format_candle_key(rows[0])}\n",
        *(f"ZELQOR;{time} UTC" for time in times),
    ]
    lookups = [
        (_format_candle_key(row), row["kline_level"])
        for row in rng.sample(rows, 200) + [rows[500]] * 120
    ]
    lookups += [(key, "1m") for key in edge_case_keys] + [
        (_format_candle_key(rows[500]), None),
        (_format_candle_key(rows[500]), ""),
    ]
    column_selections = [
        None,
        [],
        [None],
        ["close", "close"],
        ["Close"],
        ["volume", None, "closed"],
    ]
    return [
        {
            "request_id": request_id,
            "candle_key": key,
            "kline_level": level,
            "minutes_back": rng.choice([None, 0, 1, -1, 525_600, 2**31 - 1, -(2**31)]),
            "wanted": rng.choice(column_selections),
        }
        for request_id, (key, level) in enumerate(lookups)
    ]


def _generate_cells(rng: Random, rows: list[dict]) -> list[dict]:
    sampled_rows = rng.sample(rows, 30)
    writes = sampled_rows + [
        row | {"start_time": row["start_time"] + 720 * MINUTE}
        for row in sampled_rows[:20]
    ]
    writes += [writes[0], writes[30]] * 25
    rng.shuffle(writes)
    cells = []
    for index, row in enumerate(writes):
        fields = make_kline_message(row)["k"]
        qualifiers = [
            "start_time",
            "end_time",
            "kline_level",
            "open",
            "close",
            "high",
            "low",
            "volume",
        ]
        cell_values = dict(zip(qualifiers, map(str, fields.values())))
        cell_values |= {"closed": compact(fields["x"]), "btc_volume": fields["q"]}
        indicators = rng.sample(
            ["ema12", "ema26", "macd_line", "signal_line", "macd", "rsi", "RSI"], 2
        )
        puts = [(2 * index, "kline_30m", *entry) for entry in cell_values.items()]
        puts += [
            (2 * index + 1, "indexes", name, f"{rng.uniform(-1, 1):.8f}")
            for name in indicators
        ]
        for put_seq, family, qualifier, value in puts:
            value = rng.choice(
                [value] * 150 + [None, "", "NaN", "1,5", f"{value}\n", "1e3"]
            )
            cell = {
                "put_seq": put_seq,
                "row_key": _format_candle_key(row, "%I"),
                "family": family,
                "qualifier": qualifier,
            }
            cells.append(cell | {"cell_value": value})
    return cells


def _generate_delivery_attempts(rng: Random, writes: list[dict]) -> list[dict]:
    signals = [
        (_format_candle_key(row), row["seq"] + (rng.random() < 0.1))
        for row in rng.sample(writes[:-50], 250)
    ]
    minutes = [rng.randrange(160) for _ in range(400)] + [70] * 200
    attempts = []
    for attempt_id, minute in enumerate(minutes):
        key, seq = rng.choice(signals)
        outcomes = (
            [False, False, None] * 3 + [True]
            if 30 < minute < 130
            else [True, True, False]
        )
        attempted_at = to_timestamp(
            FEED_START + minute * MINUTE + rng.randrange(MINUTE)
        )
        attempt = {
            "attempt_id": attempt_id,
            "signal_key": key,
            "seq": seq,
            "attempted_at": attempted_at,
        }
        attempts.append(attempt | {"delivered": rng.choice(outcomes)})
    return attempts


def write_edge_case_market(output_dir: Path, seed: int = 7) -> str:
    """Write all input tables to ``output_dir``."""
    rng = Random(seed)
    archived_candles = []
    live_candles = []
    for symbol, level, price, archive_count, feed_count in _SERIES_SPECS:
        rows = _generate_random_walk(
            rng, symbol, level, price, range(-archive_count, feed_count)
        )
        archived_candles += rows[:archive_count]
        live_candles += rows[max(archive_count - 2, 0) :] if feed_count else []
    archive = _generate_archive_writes(rng, archived_candles)
    subscriptions = [
        ("feed.a", True),
        ("feed.a", False),
        ("feed.b", None),
        ("feed.b ", True),
        ("feed.unused", True),
    ]
    tables = {
        "candle_archive": archive,
        "kline_messages": _generate_feed_records(
            rng, [*live_candles, archived_candles[400] | {"close": to_decimal(1)}]
        ),
        "lookup_requests": _generate_lookup_requests(rng, archived_candles),
        "store_cells": _generate_cells(rng, archived_candles),
        "delivery_attempts": _generate_delivery_attempts(rng, archive),
        "subscriptions": [
            {"topic": topic, "enabled": enabled} for topic, enabled in subscriptions
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 20 + 1)
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)

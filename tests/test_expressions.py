"""Tests for key, interval, gain and formatting expressions, with ANSI mode on and off in a non-UTC time zone."""

import pytest
from pyspark.sql import functions as F

from tests.builders import START_MS, make_candle, make_df
from wickline.functions import formats
from wickline.functions.keys import candle_key, with_key_parts
from wickline.functions.measures import gain
from wickline.functions.times import (
    DAY,
    HOUR,
    MAX_EPOCH_MS,
    MINUTE,
    interval_ms,
    utc_date,
)


@pytest.fixture(scope="module", params=[True, False], ids=["ansi", "legacy"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def evaluate(session, column_name, values, expression):
    input_df = session.range(1).select(
        F.explode(F.lit(list(values))).alias(column_name)
    )
    return dict(input_df.select(column_name, expression).collect())


def test_candle_key_uses_24_hour_utc_format(session):
    expected = {
        START_MS: "A;2024-01-01 00:00:00 UTC",
        START_MS + 13 * HOUR + 999: "A;2024-01-01 13:00:00 UTC",
        1_710_037_800_000: "A;2024-03-10 02:30:00 UTC",
        MAX_EPOCH_MS: "A;9999-12-31 23:59:59 UTC",
        MAX_EPOCH_MS + 1: None,
        -1: None,
    }
    df = make_df(
        session, [make_candle(1, symbol="A", start_time=time) for time in expected]
    )
    assert dict(df.select("start_time", candle_key()).collect()) == expected


def test_only_well_formed_keys_are_parsed(session):
    malformed = [
        "",
        "A;2023-02-29 00:00:00 UTC",
        "A;2024-01-01 24:00:00 UTC",
        "A;1969-12-31 23:59:59 UTC",
    ]
    malformed += [
        ";2024-01-01 00:00:00 UTC",
        "A;B;2024-01-01 00:00:00 UTC",
        "A;2024-01-01 00:00:00 utc",
    ]
    expected = {
        " a\n;2024-03-10 02:30:00 UTC": (" a\n", 1_710_037_800_000)
    } | dict.fromkeys(malformed, (None, None))
    keys_df = session.range(1).select(
        F.explode(F.lit(list(expected))).alias("candle_key")
    )
    assert {
        key: (symbol, time) for key, symbol, time in with_key_parts(keys_df).collect()
    } == expected


def test_interval_is_parsed_from_level_or_defaults_to_one_minute(session):
    expected = {"1s": 1_000, "30m": 30 * MINUTE, "4h": 4 * HOUR, "999d": 999 * DAY}
    expected |= dict.fromkeys(
        ["1M", "tick", "05m", "1000s", "0h", "h", "", "5m\n", " 5m"], MINUTE
    )
    assert evaluate(session, "kline_level", expected, interval_ms()) == expected


def test_utc_date_ignores_session_time_zone(session):
    expected = {START_MS - 1: "2023-12-31", START_MS: "2024-01-01", -1: "1969-12-31"}
    assert (
        evaluate(
            session,
            "time",
            expected,
            utc_date(F.timestamp_millis("time")).cast("string"),
        )
        == expected
    )


def test_gain_is_relative_to_larger_price_and_avoids_negative_zero(session):
    prices = [
        (100, 125),
        (125, 100),
        (100, 107),
        (0, 0),
        (5, 0),
        (-4, 0),
        (-4, -2),
        (1000, "999.99999999"),
    ]
    df = make_df(
        session, [make_candle(n, *pair) for n, pair in enumerate(prices)]
    ).orderBy("seq")
    formatted_gains = [
        row[0] for row in df.select(formats.format_gain(gain())).collect()
    ]
    assert formatted_gains == [
        f"{value:.7f}" for value in (0.2, -0.2, 0.0654206, 0, -1, 0, -1, 0)
    ]


def test_numbers_are_formatted_without_exponent_or_grouping(session):
    expected = {
        100.0: "100",
        0.5: "0.5",
        -1.2e-7: "-0.00000012",
        -1e-12: "-0",
        1234567.25: "1234567.25",
    }
    assert (
        evaluate(session, "value", expected, formats.format_indicator(F.col("value")))
        == expected
    )
    tiny_price_df = make_df(session, [make_candle(1, 0, "0.00000001")])
    assert tiny_price_df.select(
        *[formats.format_plain(F.col(name)) for name in ("open", "close")]
    ).first() == (
        "0.00000000",
        "0.00000001",
    )

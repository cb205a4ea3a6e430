"""Test that round trips simulated in parallel blocks match a single sequential pass over the series."""

from decimal import Decimal
from random import Random

from wickline.operators.round_trips import simulate_round_trips

SCHEMA = (
    "symbol string, kline_level string, start_time bigint, n bigint, prev_closed boolean, "
    "close decimal(18,8), rsi double"
)


def reference_round_trips(symbol, signals):
    entry = None
    for n, close, rsi in signals:
        if entry is None:
            entry = (n, close) if rsi is not None and rsi <= 30 and close > 0 else None
        elif (stop_loss_hit := close <= entry[1] * Decimal("0.99")) or (
            rsi is not None and rsi >= 70
        ):
            yield (
                symbol,
                "1m",
                *entry,
                n,
                close,
                "stop" if stop_loss_hit else "overbought",
            )
            entry = None
    if entry:
        yield (symbol, "1m", *entry, None, None, "open")


def test_round_trips_match_sequential_reference(splitting_spark):
    rng = Random(5)
    scenarios = {
        "mixed": ([-40, -10, 0, 10, 40], [None, 10.0, 30.0, 50.0, 50.0, 50.0, 70.0]),
        "never_overbought": ([-30, 0, 30], [20.0, 50.0, 50.0]),
        "sliding": ([-7, -3], [5.0]),
        "held_throughout": ([0], [25.0]),
        "through_zero": ([-100, -100, 30], [20.0, 20.0, 80.0]),
    }
    rows, expected = [], []
    for symbol, (price_changes, rsi_values) in scenarios.items():
        close, signals = Decimal(100), []
        for n in range(36, 400):
            close += Decimal(rng.choice(price_changes)) / 100
            # A long run of candles with prev_closed=False leaves entire blocks without a signal.
            rows.append(
                (symbol, "1m", n, n, not 200 < n < 250, close, rng.choice(rsi_values))
            )
            signals += [(n, *rows[-1][-2:])] * rows[-1][4]
        expected += reference_round_trips(symbol, signals)

    trips = (
        simulate_round_trips(splitting_spark.createDataFrame(rows, SCHEMA))
        .drop("trip_return")
        .collect()
    )
    assert sorted(map(tuple, trips)) == sorted(expected)
    assert {trip.exit_reason for trip in trips} == {"stop", "overbought", "open"}

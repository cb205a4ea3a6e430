"""Test the portfolio backtest against a sequential reference implementation."""

import pytest

from tests.comparing import run_reference_query
from wickline.plans.signals import portfolio_backtest


def reference_backtest(candles: list[dict]) -> list[tuple]:
    closes = {
        (row["symbol"], row["kline_level"], row["start_time"]): float(row["close"])
        for row in candles
    }
    returns_by_period: dict[tuple, dict] = {}
    for row in filter(lambda row: row["is_signal"], candles):
        symbol_returns = returns_by_period.setdefault(
            (row["kline_level"], row["start_time"]), {}
        )
        if row["closed"] and row["close"] > 0 and row["side"] == "up":
            next_close = closes.get(
                (row["symbol"], row["kline_level"], row["start_time"] + row["step"]), 0
            )
            symbol_returns[row["symbol"]] = (
                next_close / float(row["close"]) - 1 if next_close > 0 else 0
            )

    results, state_by_level = [], {}
    for (level, start_time), symbol_returns in sorted(returns_by_period.items()):
        prev_weights, equity, peak = state_by_level.get(level, ({}, 1, 1))
        weights = {symbol: 1 / len(symbol_returns) for symbol in symbol_returns}
        portfolio_return = sum(
            weights[symbol] * symbol_return
            for symbol, symbol_return in symbol_returns.items()
        )
        turnover = sum(
            abs(weights.get(symbol, 0) - prev_weights.get(symbol, 0))
            for symbol in weights | prev_weights
        )
        equity *= 1 + portfolio_return
        state_by_level[level] = weights, equity, max(peak, equity)
        results.append(
            (
                level,
                start_time,
                len(symbol_returns),
                portfolio_return,
                turnover,
                equity,
                1 - equity / max(peak, equity),
            )
        )
    return results


def test_returns_turnover_and_equity_match_reference(market):
    expected = reference_backtest(
        run_reference_query("stored_indicators", market[1]).to_pylist()
    )
    actual = sorted(portfolio_backtest(*market).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9, abs=1e-10) for row in expected
    ]

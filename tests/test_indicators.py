"""Tests for indicators against expected values known in closed form or computed with exact fractions."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    MINUTE,
    START_MS,
    make_candle,
    make_df,
    make_series,
    make_zigzag_series,
)
from wickline.functions.smoothing import Periods
from wickline.operators import frames, indicators
from wickline.operators.candles import last_write
from wickline.operators.signals import select_signals
from wickline.schemas import INDICATOR_COLUMNS


@pytest.fixture(scope="module")
def table(spark):
    superseded_versions = [
        row | {"seq": -row["seq"], "close": row["open"], "closed": False}
        for row in make_zigzag_series(symbol="revised")
    ]
    writes = [
        *make_series(list(range(100, 141)), symbol="ramp"),
        *make_series([f"{price}e-8" for price in range(100, 141)], symbol="tiny"),
        *make_series(list(range(140, 99, -1)), symbol="falling"),
        *make_series([5] * 41, symbol="flat"),
        *make_zigzag_series(symbol="zig"),
        *make_series([9] * 41, symbol="zig", kline_level="tick"),
        *make_zigzag_series(symbol="revised") * 2,
        *superseded_versions,
        *[row for row in make_zigzag_series(symbol="gap") if row["seq"] != 30],
        *make_zigzag_series(symbol="reopened"),
        make_zigzag_series(symbol="reopened")[36] | {"seq": 99, "closed": False},
    ]
    return indicators.indicator_table(last_write(make_df(spark, writes[::-1])))


@pytest.fixture(scope="module")
def values(table):
    return (
        table.where("kline_level = '1m'")
        .toPandas()
        .set_index(["symbol", "n"])
        .sort_index()
    )


def test_each_indicator_starts_after_its_warmup_period(values):
    first_valid_indices = {
        name: values.loc["ramp", name].first_valid_index() for name in INDICATOR_COLUMNS
    }
    assert first_valid_indices == {
        "ema12": 12,
        "rsi": 15,
        "ema26": 26,
        "macd_line": 27,
        "signal_line": 35,
        "macd": 35,
    }


def test_ema_lags_linear_trend_by_half_its_period(values):
    assert values.loc[("ramp", 40), INDICATOR_COLUMNS].tolist() == pytest.approx(
        [134.5, 127.5, 7, 7, 0, 100], abs=1e-9
    )
    assert values.loc[("tiny", 40), "macd_line"] == pytest.approx(7e-8, rel=1e-9, abs=0)


@pytest.mark.parametrize(
    ("n", "expected"),
    [
        (15, [107.62520862, np.nan, np.nan, np.nan, np.nan, 51.01994957]),
        (26, [110.20281138, 108.23076923, np.nan, np.nan, np.nan, 51.02776230]),
        (27, [109.86391733, 108.21367521, 1.65024211, np.nan, np.nan, 51.08106143]),
        (
            35,
            [
                111.39554382,
                109.96659919,
                1.42894463,
                1.68198290,
                -0.25303827,
                51.06582054,
            ],
        ),
        (
            40,
            [
                113.70193278,
                111.74387361,
                1.95805917,
                1.83588009,
                0.12217908,
                51.70629657,
            ],
        ),
    ],
)
def test_zigzag_series_matches_expected_values(values, n, expected):
    assert values.loc[("zig", n), INDICATOR_COLUMNS].tolist() == pytest.approx(
        expected, abs=1e-8, nan_ok=True
    )


def test_rsi_is_zero_without_gains_and_null_for_flat_prices(values):
    assert (values.loc["falling"].rsi.dropna() == 0).all()
    assert values.loc["flat"].rsi.isna().all()


def test_superseded_versions_and_duplicates_are_ignored(values):
    pd.testing.assert_frame_equal(values.loc["revised"], values.loc["zig"])


def test_missing_or_open_previous_candle_masks_one_row_without_resetting_averages(
    values,
):
    assert values.loc[("gap", 30), INDICATOR_COLUMNS].isna().all()
    assert values.loc[("reopened", 38), INDICATOR_COLUMNS].isna().all()
    pd.testing.assert_frame_equal(
        values.loc["reopened"].drop(38), values.loc["zig"].drop(38)
    )


def test_signals_start_after_warmup_and_skip_masked_candles(table):
    counts = dict(
        select_signals(table)
        .where("kline_level = '1m'")
        .groupBy("symbol")
        .count()
        .collect()
    )
    assert [counts[symbol] for symbol in ("zig", "flat", "gap", "reopened")] == [
        5,
        5,
        4,
        4,
    ]


def test_custom_macd_periods_change_warmup_lengths(spark):
    pdf = indicators.indicator_table(
        make_df(spark, make_series(list(range(100, 121)))), Periods(3, 5, 2)
    ).toPandas()
    pdf = pdf.set_index("n").sort_index()
    assert [pdf[name].first_valid_index() for name in INDICATOR_COLUMNS] == [
        3,
        5,
        6,
        7,
        7,
        15,
    ]
    assert pdf.macd_line.dropna().tolist() == pytest.approx([1] * 15)


def test_bollinger_bands_preserve_small_deviation_at_large_prices(spark):
    closes = ["9000000000.00000001", "9000000000.00000003"] * 14
    rows = frames.price_bands(
        make_df(spark, make_series(closes) + make_series([0.1] * 28, symbol="flat"))
    ).collect()
    assert {row.symbol: row.deviation for row in rows} == {
        "AAA": pytest.approx(1e-8, rel=1e-12, abs=0),
        "flat": 0,
    }


def test_null_volume_keeps_its_position_in_history(spark):
    candles_df = make_df(
        spark, [make_candle(1), make_candle(2, volume=None), make_candle(3)]
    )
    latest_df = frames.select_history_measure(candles_df, "volume").where(
        f"start_time = {START_MS + 2 * MINUTE}"
    )
    volume_by_label = dict(latest_df.select("label", "measure_value").collect())
    assert volume_by_label == {"volume-00": 10, "volume-01": None, "volume-02": 10}
    with pytest.raises(ValueError, match="measure"):
        frames.select_history_measure(candles_df, "high")

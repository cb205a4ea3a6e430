"""Property-based tests for the array recurrences."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wickline.functions.series_tail import Candles, SeriesTail, advance_tail
from wickline.functions.smoothing import (
    Averages,
    Periods,
    decayed_sums,
    ema_steps,
    macd_levels,
    smooth,
    wilder_steps,
)
from wickline.operators.carries import LinearRecurrence

prices = st.lists(st.floats(0, 1e10), min_size=1, max_size=90).map(np.array)
periods = st.builds(
    Periods, st.integers(1, 12), st.integers(12, 30), st.integers(1, 10)
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(prices, st.integers(1, 30))
def test_ema_is_seeded_with_mean_then_follows_recurrence(values, period):
    levels = smooth(values, period)[1:]
    for index in range(period - 1, len(values)):
        expected_ema = (values[index] - levels[index - 1]) * (
            2 / (period + 1)
        ) + levels[index - 1]
        assert levels[index] == (
            expected_ema if index >= period else pytest.approx(values[:period].mean())
        )


@pytest.mark.parametrize("period", [1, 26, 500])
@pytest.mark.parametrize("kind", [ema_steps, wilder_steps])
def test_vectorized_smoothing_exactly_matches_sequential(kind, period):
    values = np.random.default_rng(0).lognormal(0, 3, 100_003)
    values[20_000:30_000], values[50_000:70_000] = 0.1, 0
    assert smooth(values, period, period, 7.0, kind).tolist() == [
        7.0,
        *kind(period, 7.0, values.tolist()),
    ]


@no_deadline
@given(prices, periods, st.integers(1, 40))
def test_chunked_advance_tail_exactly_matches_single_pass(
    values, macd_periods, chunk_size
):
    indices = np.arange(len(values))
    candles = Candles(
        indices + indices // 7, values, np.rint(values % 1000) - 500, indices % 5 > 0
    )
    _, full_outputs = advance_tail(Averages(), candles, 1, macd_periods)
    tail = SeriesTail()
    for offset in range(0, len(values), chunk_size):
        chunk_slice = slice(offset, offset + chunk_size)
        tail_length = len(tail.candles.price)
        tail, chunk_outputs = advance_tail(
            tail.averages,
            tail.candles.followed_by(candles.take(chunk_slice)),
            1,
            macd_periods,
        )
        assert all(
            np.array_equal(actual[tail_length:], expected[chunk_slice])
            for actual, expected in zip(chunk_outputs, full_outputs)
        )


@no_deadline
@given(st.lists(st.floats(-100, 100), max_size=70).map(np.array))
def test_decayed_sums_match_reference_loop(values):
    decays = np.array([0, 0.3, 0.99, 1])
    expected = [np.array([1.0, -2.0, 3.0, 0.0])]
    for value in values:
        expected.append(decays * expected[-1] + value)
    np.testing.assert_allclose(
        decayed_sums(values, decays, expected[0]), expected, atol=1e-9
    )


def compute_levels_in_blocks(closes, macd_periods, block_size):
    recurrence = LinearRecurrence(
        3,
        lambda offset, initial_levels, block_closes: macd_levels(
            block_closes, macd_periods, Averages(offset, *initial_levels)
        )[:, -1],
    )
    levels = np.zeros(3)
    for offset in range(0, len(closes), block_size):
        block_closes = closes[offset : offset + block_size]
        levels = recurrence.hand_on(
            offset,
            levels,
            len(block_closes),
            recurrence.advance(offset, np.zeros(3), block_closes),
        )
    return levels


@no_deadline
@given(prices, periods, st.integers(1, 40))
def test_blockwise_macd_levels_match_single_pass(values, macd_periods, block_size):
    expected = macd_levels(values, macd_periods, Averages())[:, -1]
    assert compute_levels_in_blocks(values, macd_periods, block_size) == pytest.approx(
        expected, rel=1e-13, abs=1e-13 * values.max() + 1e-320
    )


def test_nonzero_fixed_point_levels_are_preserved_across_blocks():
    closes = np.append(np.full(100, 1e10), np.zeros(100_000))
    expected = macd_levels(closes, Periods(), Averages())[:, -1]
    assert expected.all()
    assert (
        compute_levels_in_blocks(closes, Periods(), 30_000).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("lengths", [(0, 26, 9), (27, 26, 9), (12, 26, 0)])
def test_rejects_invalid_macd_periods(lengths):
    with pytest.raises(ValueError, match="periods"):
        Periods(*lengths)

"""Tests that approximate quantiles and distinct counts stay within their stated error bounds."""

import numpy as np
import pytest

from tests.comparing import run_reference_query_pandas
from wickline.functions.times import DAY
from wickline.plans.feed import distinct_candle_estimates, feed_lag_quantiles
from wickline.plans.indicators import rsi_quantiles
from wickline.schemas import CANDLE_KEY, SERIES_KEY


def assert_rank_within_error(estimate, values, quantile, relative_error):
    ranks = np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=0, atol=1e-9)) + 1
    assert (
        np.abs(ranks - quantile * len(values)).min() <= relative_error * len(values) + 1
    )


def test_lag_quantiles(spark, either_dir):
    closed_messages = (
        run_reference_query_pandas("valid_messages", either_dir)
        .query("closed")
        .dropna(subset="received_at")
    )
    lags = (
        closed_messages.received_at.astype("int64") // 1_000 - closed_messages.end_time
    ).groupby([closed_messages.topic, closed_messages.hour_start])
    rows = feed_lag_quantiles(spark, either_dir).collect()
    assert len(rows) == lags.ngroups
    for row in rows:
        values = lags.get_group((row.topic, row.hour_start))
        assert (row.messages, row.max_lag) == (len(values), values.max())
        for quantile, estimate in [
            (0.5, row.p50_lag),
            (0.95, row.p95_lag),
            (0.99, row.p99_lag),
        ]:
            assert_rank_within_error(estimate, values, quantile, 0.001)


def test_rsi_quantiles(spark, either_dir):
    rsi_by_series = (
        run_reference_query_pandas("indicator_table", either_dir)
        .dropna(subset="rsi")
        .groupby(SERIES_KEY)
        .rsi
    )
    rows = rsi_quantiles(spark, either_dir).collect()
    assert len(rows) == rsi_by_series.ngroups
    for row in rows:
        values = rsi_by_series.get_group(row[:2])
        assert row.candles == len(values)
        for quantile, estimate in [
            (0.05, row.rsi_p05),
            (0.5, row.rsi_p50),
            (0.95, row.rsi_p95),
        ]:
            assert_rank_within_error(estimate, values, quantile, 0.002)


def test_distinct_estimates(spark, either_dir):
    valid_messages = run_reference_query_pandas("valid_messages", either_dir).dropna(
        subset="received_at"
    )
    period_starts = {
        "hour": valid_messages.hour_start,
        "day": valid_messages.hour_start // DAY * DAY,
        "all": valid_messages.hour_start * 0,
    }
    expected = {
        (grain, start): pytest.approx(
            (len(group.drop_duplicates(CANDLE_KEY)), group.symbol.nunique()), rel=0.03
        )
        for grain, starts in period_starts.items()
        for start, group in valid_messages.groupby(starts)
    }
    assert {
        row[:2]: row[2:]
        for row in distinct_candle_estimates(spark, either_dir).collect()
    } == expected

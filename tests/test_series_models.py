"""Test per-series models against reference implementations using loops and dense linear algebra."""

import numpy as np
import pytest

from tests.builders import make_df, make_series
from tests.comparing import load_archived_candles
from wickline.models.autoregression import fit_autoregression
from wickline.plans import learning
from wickline.schemas import SERIES_KEY


def collect_by_series(df):
    return {row[:2]: row for row in df.collect()}


def smoothing_rmse(volumes, alphas):
    level, squared_error_sum = volumes[0], 0
    for volume in volumes[1:]:
        squared_error_sum += (volume - level) ** 2
        level = (volume - level) * alphas + level
    return np.sqrt(squared_error_sum / (len(volumes) - 1))


def test_volume_smoothing_alpha_minimizes_rmse_over_grid(market):
    grouped_volumes = (
        load_archived_candles(market[1])
        .query("closed")
        .dropna(subset="volume")
        .groupby(SERIES_KEY)
        .volume
    )
    volumes = {
        key: values.to_numpy() for key, values in grouped_volumes if len(values) >= 30
    }
    fits = collect_by_series(learning.ema_smoothing_fit(*market))
    assert fits.keys() == volumes.keys()
    for key, fit in fits.items():
        fitted_rmse, default_rmse, *grid_rmses = smoothing_rmse(
            volumes[key], np.append([fit.alpha, 2 / 13], np.arange(1, 101) / 100)
        )
        assert (fit.candles, fit.rmse, fit.default_rmse) == pytest.approx(
            (len(volumes[key]), fitted_rmse, default_rmse), rel=1e-9
        )
        assert fit.rmse <= min(grid_rmses) * (1 + 1e-9)


def reference_garch(gains, alphas, betas):
    mean_square = np.mean(gains**2)
    variance = np.full(len(alphas), mean_square)
    loss = 0
    for gain in gains:
        loss += np.log(variance) + gain**2 / variance
        variance = (
            (1 - alphas - betas) * mean_square + alphas * gain**2 + betas * variance
        )
    return loss / len(gains), np.sqrt(variance)


def test_garch_fit_minimizes_loss_over_grid(market):
    grouped_gains = (
        load_archived_candles(market[1]).query("closed").groupby(SERIES_KEY).gain
    )
    gains = {
        key: values.to_numpy()
        for key, values in grouped_gains
        if len(values) >= 50 and values.any()
    }
    grid = [
        (alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)
    ]
    fits = collect_by_series(learning.volatility_forecast(*market))
    assert fits.keys() == gains.keys()
    for key, fit in fits.items():
        losses, forecasts = reference_garch(
            gains[key], *np.array([(fit.alpha, fit.beta), *grid]).T
        )
        expected = (len(gains[key]), np.mean(gains[key] ** 2), losses[0], forecasts[0])
        assert (
            fit.candles,
            fit.mean_square,
            fit.loss,
            fit.next_volatility,
        ) == pytest.approx(expected, rel=1e-9)
        assert fit.loss <= losses.min() + 1e-9


def test_autoregression_matches_least_squares(market):
    expected = {}
    for key, candles in load_archived_candles(market[1]).groupby(SERIES_KEY):
        valid_mask = (candles.closed & candles.prev_closed & (candles.n > 3)).to_numpy()
        design_matrix = np.column_stack(
            [np.ones(len(candles)), *(candles.gain.shift(lag) for lag in (1, 2, 3))]
        )[valid_mask]
        if len(design_matrix) >= 30:
            coefficients, residual, rank, _ = np.linalg.lstsq(
                design_matrix, candles.gain[valid_mask]
            )
            expected[key] = (len(design_matrix), *[None] * 5)
            if rank == 4:
                rmse = np.sqrt(residual[0] / len(design_matrix))
                expected[key] = pytest.approx(
                    (len(design_matrix), *coefficients, rmse), rel=1e-8, abs=1e-12
                )
    assert {
        key: row[2:]
        for key, row in collect_by_series(learning.gain_autoregression(*market)).items()
    } == expected


def test_autoregression_returns_nulls_for_rank_deficient_periodic_gains(spark):
    [fit] = fit_autoregression(make_df(spark, make_series([3, 7, 4] * 20))).collect()
    assert fit[2:] == (56, None, None, None, None, None)


def test_anomaly_scores_match_squared_mahalanobis_distances(market):
    valid_candles = load_archived_candles(market[1]).query(
        "closed and close > 0 and quote_volume >= 0"
    )
    expected = {}
    for key, rows in valid_candles.dropna(subset=["high", "low"]).groupby(SERIES_KEY):
        features = np.column_stack(
            [
                rows.gain,
                (rows.high - rows.low) / rows.close,
                np.log1p(rows.quote_volume),
            ]
        )
        if len(rows) < 30:
            continue
        scores = [None] * len(rows)
        if (
            np.ptp(features, axis=0).all()
            and np.linalg.det(np.corrcoef(features.T)) >= 1e-6
        ):
            centred = features - features.mean(axis=0)
            squared_distances = (
                centred @ np.linalg.inv(np.cov(features.T, bias=True)) * centred
            ).sum(axis=1)
            scores = [
                pytest.approx(squared_distance, rel=1e-7)
                for squared_distance in squared_distances
            ]
        expected |= {
            (*key, start_time): score
            for start_time, score in zip(rows.start_time, scores)
        }
    rows = learning.candle_anomaly_scores(*market).collect()
    assert {row[:3]: row.score for row in rows} == expected
    assert all(
        row.unusual == (None if row.score is None else row.score > 16.27)
        for row in rows
    )

"""Tests for the direction model on held-out signals and the regime model on synthetic data with known regimes."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    MINUTE,
    START_MS,
    to_decimal,
    make_candle,
    make_df,
    make_series,
)
from tests.comparing import load_archived_candles, run_reference_query_pandas
from wickline.models import direction, regimes
from wickline.models.regimes import REGIMES, RegimeModel, build_feature_sequences
from wickline.plans.learning import direction_classifier, market_regimes
from wickline.plans.live import stream_direction_scores
from wickline.plans.shared import load_archive_candles
from wickline.schemas import CANDLE_KEY


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def compute_direction_labels(candles: pd.DataFrame) -> pd.DataFrame:
    non_flat = candles.query("kline_level == '1m' and closed and gain != 0")
    return pd.DataFrame(
        {
            "symbol": non_flat.symbol,
            "start_time": non_flat.start_time - MINUTE,
            "rose": non_flat.gain > 0,
        }
    )


def test_holdout_auc_is_comparable_to_gain_baseline(spark, data_dir):
    candles = load_archived_candles(data_dir)
    examples = candles.query("kline_level == '1m' and n >= 36 and prev_closed").merge(
        compute_direction_labels(candles)
    )
    held_out = examples[
        examples.start_time
        > np.quantile(examples.start_time, 0.8, method="inverted_cdf")
    ]
    scored = direction_classifier(spark, data_dir).toPandas()
    joined = held_out.merge(scored)
    assert len(joined) == len(held_out) == len(scored) > 1_000
    assert area_under_curve(joined.probability, joined.rose) > max(
        area_under_curve(joined.gain, joined.rose) - 0.03, 0.5
    )


def test_live_signal_auc_is_comparable_to_gain_baseline(spark, data_dir):
    scored = stream_direction_scores(spark, data_dir).orderBy("seq").toPandas()
    signals = run_reference_query_pandas("live_messages", data_dir).query(
        "is_signal and closed and kline_level == '1m'"
    )
    assert scored.seq.tolist() == sorted(signals.seq)
    assert (
        scored.gain.tolist()
        == (signals.sort_values("seq").own_ticks.astype(float) / 1e7).tolist()
    )
    joined = scored.merge(
        compute_direction_labels(
            run_reference_query_pandas("indicator_backfill", data_dir)
        )
    )
    assert area_under_curve(joined.probability, joined.rose) > max(
        area_under_curve(joined.gain, joined.rose) - 0.03, 0.5
    )


def test_model_predicts_reversals_after_save_and_load(spark, tmp_path):
    train_df, test_df = direction.split_by_time(
        direction.build_labelled_examples(
            make_df(spark, make_series([100, 102, 99, 101] * 40))
        )
    )
    direction.DirectionModel.fit(train_df).save(spark, tmp_path)
    scored = direction.DirectionModel.load(spark, tmp_path).score(test_df).collect()
    assert scored and all((row.probability > 0.5) == row.rose for row in scored)
    with pytest.raises(FileNotFoundError):
        direction.DirectionModel.load(spark, tmp_path / "elsewhere")


def test_single_class_training_data_yields_valid_probabilities(spark):
    rising_df = direction.build_labelled_examples(
        make_df(spark, make_series(list(range(100, 160))))
    )
    assert all(
        0.9 < row.probability < 1
        for row in direction.DirectionModel.fit(rising_df).score(rising_df).collect()
    )


def test_regime_model_generalizes_to_unseen_symbol(spark):
    rng = np.random.default_rng(4)
    regime_params = {
        "calm": (0, 0.001, 1),
        "trending": (0.002, 0.001, 1.5),
        "turbulent": (0, 0.01, 5),
    }
    true_regimes = [REGIMES[n // 150 % 3] for n in range(900)]

    def simulate_candles(symbol, price):
        for n, regime in enumerate(true_regimes, 1):
            drift, noise, volume = regime_params[regime]
            open_price = price
            price = price * (1 + rng.normal(drift, noise))
            yield make_candle(
                n,
                open_price,
                price,
                symbol=symbol,
                volume=to_decimal(volume * rng.lognormal(0, 0.4)),
            )

    model = RegimeModel.fit(
        build_feature_sequences(
            make_df(spark, [*simulate_candles("A", 0.01), *simulate_candles("B", 500)])
        )
    )
    labels = model.label(
        build_feature_sequences(make_df(spark, list(simulate_candles("C", 3))))
    ).collect()
    assert (
        np.mean(
            [
                row.regime == true_regimes[(row.start_time - START_MS) // MINUTE]
                for row in labels
            ]
        )
        > 0.85
    )


def test_splitting_series_into_sequences_preserves_almost_all_labels(
    spark, data_dir, monkeypatch
):
    sequences = build_feature_sequences(load_archive_candles(spark, data_dir))
    model = RegimeModel.fit(sequences)
    monkeypatch.setattr(regimes, "SEQUENCE_CANDLES", 10**9)
    unsplit_labels = model.label(
        build_feature_sequences(load_archive_candles(spark, data_dir))
    ).toPandas()
    joined = unsplit_labels.merge(model.label(sequences).toPandas(), on=CANDLE_KEY)
    assert (joined.regime_x == joined.regime_y).sum() >= 0.999 * len(unsplit_labels)


def test_every_candle_gets_exactly_one_regime(splitting_spark, odd_dir):
    labels = (
        market_regimes(splitting_spark, odd_dir)
        .toPandas()
        .sort_values(CANDLE_KEY, ignore_index=True)
    )
    pd.testing.assert_frame_equal(
        labels[CANDLE_KEY], load_archived_candles(odd_dir)[CANDLE_KEY]
    )
    assert set(labels.regime) == set(REGIMES)
    assert labels.probability.between(1 / 3, 1).all()

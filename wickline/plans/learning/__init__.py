"""Models fitted to stored candles: period tuning, forecasting, clustering, and regime and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models import direction, forecasts, tuning
from wickline.models.anomalies import compute_anomaly_scores
from wickline.models.autoregression import fit_autoregression
from wickline.models.regimes import RegimeModel, build_feature_sequences
from wickline.models.shapes import ShapeModel, materialize_unit_shapes
from wickline.plans.shared import load_archive_candles
from wickline.storage.outputs import publish
from wickline.storage.scratch import generate_unique_path


def macd_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate twelve MACD parameter sets per series, scoring each by its forward gain while in a position."""
    return tuning.sweep_periods(load_archive_candles(spark, data_dir))


def walk_forward_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each series' best MACD parameters on past data and evaluate them on the following period."""
    return tuning.run_walk_forward(load_archive_candles(spark, data_dir))


def ema_smoothing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the EMA smoothing factor that best predicts each series' next volume."""
    return forecasts.fit_volume_smoothing(load_archive_candles(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility model to each series' gains and forecast the magnitude of the next move."""
    return forecasts.fit_volatility(load_archive_candles(spark, data_dir))


def gain_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per series that predicts each gain from the previous three."""
    return fit_autoregression(load_archive_candles(spark, data_dir))


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each candle's gain, range and turnover are within its series."""
    return compute_anomaly_scores(load_archive_candles(spark, data_dir))


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a direction model on the earliest 80% of one-minute signals, then score the latest 20%."""
    train_df, test_df = direction.split_by_time(
        direction.build_labelled_examples(load_archive_candles(spark, data_dir))
    )
    model = direction.DirectionModel.fit(train_df)
    model.save(spark, generate_unique_path(spark, "direction-model"))
    return model.score(test_df).select("symbol", "start_time", "rose", "probability")


def history_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each one-minute history window to one of eight shape clusters, and write the centroids."""
    shapes_df = materialize_unit_shapes(load_archive_candles(spark, data_dir))
    model = ShapeModel.fit(shapes_df)
    publish(model.to_frame(spark), generate_unique_path(spark, "shape-centres"))
    return model.label(shapes_df)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a hidden Markov model, then label each candle as calm, trending or turbulent."""
    sequences = build_feature_sequences(load_archive_candles(spark, data_dir))
    model = RegimeModel.fit(sequences)
    publish(model.to_frame(spark), generate_unique_path(spark, "regime-model"))
    return model.label(sequences)

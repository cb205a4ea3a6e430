"""Queries for measures and indicators of stored candles, from per-candle gain to the full indicator table."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.measures import gain
from wickline.functions.smoothing import DEFAULT_PERIODS
from wickline.operators import frames, indicators, resample
from wickline.operators.candles import get_latest_rows
from wickline.plans.shared import load_archive_candles, stored_indicators
from wickline.schemas import CANDLE_KEY, MACD_COLUMNS
from wickline.storage.outputs import publish
from wickline.storage.scratch import generate_unique_path, materialize


def candle_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's signed price change relative to the larger of its open and close."""
    return load_archive_candles(spark, data_dir).select(
        *CANDLE_KEY, "open", "close", gain().alias("gain")
    )


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, close, volume and closed flag of the candle exactly one interval earlier."""
    candles_df = frames.with_previous(
        load_archive_candles(spark, data_dir), ["open", "close", "volume"]
    )
    return candles_df.select(
        *CANDLE_KEY, "prev_open", "prev_close", "prev_volume", "prev_closed"
    )


def previous_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each candle immediately follows a closed candle."""
    return frames.with_previous(load_archive_candles(spark, data_dir)).select(
        *CANDLE_KEY, "prev_closed"
    )


def candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each candle's trailing history window into one row per slot."""
    return frames.explode_history(load_archive_candles(spark, data_dir))


def history_select(
    spark: SparkSession, data_dir: str, measure: str = "closed"
) -> DataFrame:
    """Select one measure (the close price by default) and its slot labels from each history window."""
    return frames.select_history_measure(load_archive_candles(spark, data_dir), measure)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period simple moving averages of the close."""
    return frames.compute_simple_moving_averages(load_archive_candles(spark, data_dir))


def gain_loss_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average gain and average loss over the last 14 candles."""
    return frames.compute_simple_rsi(load_archive_candles(spark, data_dir)).drop("rsi")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI-14 from simple averages of open-to-close gains, and include those averages."""
    return frames.compute_simple_rsi(load_archive_candles(spark, data_dir))


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed close-to-close RSI used by charting tools, alongside the simple RSI."""
    return indicators.smoothed_rsi(load_archive_candles(spark, data_dir))


def rsi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower, middle and upper RSI quantiles per series, for calibrating alert thresholds."""
    return indicators.compute_rsi_quantiles(load_archive_candles(spark, data_dir))


def warmup_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each candle with its warm-up phase, or as gated by a missing or unclosed previous candle."""
    return frames.label_warmup_phases(load_archive_candles(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both EMAs and the MACD line, signal line and histogram, without gating on ``prev_closed``."""
    return stored_indicators(spark, data_dir, gate=False).select(
        *CANDLE_KEY, "n", *MACD_COLUMNS
    )


def ema_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMA-12 of the close, seeded with the mean of the first 12 closes."""
    return ema_macd(spark, data_dir).select(*CANDLE_KEY, "n", "ema12")


def ema_slow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMA-26 of the close, seeded with the mean of the first 26 closes."""
    return ema_macd(spark, data_dir).select(*CANDLE_KEY, "n", "ema26")


def macd_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast EMA minus the slow EMA, starting one candle after the slow EMA is seeded."""
    return ema_macd(spark, data_dir).select(*CANDLE_KEY, "n", "macd_line")


def signal_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' first signal line value (the mean of nine MACD line values) and first histogram value."""
    seeds_df = ema_macd(spark, data_dir).filter(
        f"n = {DEFAULT_PERIODS.first_signal - 1}"
    )
    return seeds_df.select(*CANDLE_KEY, "macd_line", "signal_line", "macd")


def signal_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMA-9 of the MACD line."""
    return ema_macd(spark, data_dir).select(*CANDLE_KEY, "n", "signal_line")


def macd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line minus its signal line."""
    return ema_macd(spark, data_dir).select(*CANDLE_KEY, "n", "macd")


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of all six indicators, null where the previous candle is missing or unclosed."""
    return publish(
        indicators.indicator_table(load_archive_candles(spark, data_dir)),
        generate_unique_path(spark, "indicators"),
    )


def latest_macd_lines(spark: SparkSession, data_dir: str, count: int = 9) -> DataFrame:
    """Return the latest ``count`` non-null MACD line values per series; gated candles are not counted."""
    macd_df = stored_indicators(spark, data_dir).filter("macd_line IS NOT NULL")
    return get_latest_rows(macd_df, count).select(*CANDLE_KEY, "recency", "macd_line")


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands around the 26-period moving average, plus a volume-weighted price."""
    return frames.price_bands(load_archive_candles(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles whose volume is at least five times the median of their history window."""
    return frames.volume_spikes(load_archive_candles(spark, data_dir))


def candle_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute candles to 5-minute, 30-minute, hourly and daily intervals."""
    return resample.resample(load_archive_candles(spark, data_dir))


def resampled_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 30-minute indicators for each symbol using only its one-minute candles."""
    resampled_df = resample.resample(
        load_archive_candles(spark, data_dir), ["5m", "30m"]
    )
    return indicators.indicator_table(
        materialize(resampled_df.select(*indicators.INDICATOR_INPUTS), "resampled")
    )


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored candles, filling gaps of up to 60 intervals with flat candles."""
    return resample.fill_gaps(load_archive_candles(spark, data_dir))

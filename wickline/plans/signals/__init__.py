"""Queries that list the signals of stored candles, detect their turning points and resend them."""

from pyspark.sql import DataFrame, SparkSession
from wickline.operators import asof, events
from wickline.operators.portfolio import backtest_portfolio
from wickline.operators.round_trips import simulate_round_trips
from wickline.operators.signals import payload, select_signals
from wickline.plans.shared import load_archive_candles, stored_indicators
from wickline.schemas import CANDLE_KEY
from wickline.sources.tables import read_table
from wickline.storage.scratch import generate_unique_path


def signal_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, close, RSI and MACD histogram of each stored candle that has a signal."""
    return select_signals(stored_indicators(spark, data_dir))


def signal_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON payload sent to a receiver for each stored signal."""
    return signal_filter(spark, data_dir).select(
        *CANDLE_KEY, payload().alias("payload")
    )


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the signals where the MACD line crosses its signal line."""
    return events.find_crossovers(load_archive_candles(spark, data_dir))


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous periods in which a series is overbought or oversold."""
    return events.find_rsi_zone_episodes(load_archive_candles(spark, data_dir))


def price_rsi_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new price highs and lows that RSI does not confirm."""
    return events.find_divergences(load_archive_candles(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns after MACD crossovers by level, direction and horizon."""
    return events.summarize_forward_returns(load_archive_candles(spark, data_dir))


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades that enter when oversold and exit when overbought or at a 1% stop loss."""
    return simulate_round_trips(stored_indicators(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value, turnover and drawdown of an equal-weight portfolio of all symbols with a bullish MACD."""
    return backtest_portfolio(load_archive_candles(spark, data_dir))


def multi_level_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each one-minute signal to the indicators of the latest completed 5- and 30-minute candles."""
    return asof.with_coarse_indicators(load_archive_candles(spark, data_dir))


def indicator_asof_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return the latest signal whose candle had ended by the requested time."""
    return asof.signals_as_of(
        signal_filter(spark, data_dir), read_table(spark, data_dir, "lookup_requests")
    )

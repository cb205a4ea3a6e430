"""Market-wide queries across all symbols: screeners, breadth and correlation."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models import correlation, factor, patterns
from wickline.operators import market
from wickline.plans.shared import (
    REFERENCE_SYMBOL,
    load_archive_candles,
    stored_indicators,
)


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest signal per series with its staleness and RSI rank."""
    return market.snapshot(stored_indicators(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining, overbought and oversold symbols per timestamp, with the advance-decline line."""
    return market.breadth(stored_indicators(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each hour."""
    return market.top_movers(load_archive_candles(spark, data_dir))


def lead_symbol_beta(
    spark: SparkSession, data_dir: str, lead: str = REFERENCE_SYMBOL
) -> DataFrame:
    """Compute the daily beta of each symbol's gains against the benchmark symbol ``lead``."""
    return market.compute_lead_betas(load_archive_candles(spark, data_dir), lead)


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all symbol pairs whose one-minute gains have a correlation of at least 0.7."""
    return correlation.correlated_pairs(load_archive_candles(spark, data_dir))


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into the connected components of the gain correlation graph."""
    return correlation.cluster_by_correlation(load_archive_candles(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the common factor of all one-minute gains."""
    return factor.compute_market_factor(load_archive_candles(spark, data_dir))


def similar_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol's latest 26-candle pattern, find the five most similar earlier patterns in other symbols."""
    return patterns.find_similar_histories(load_archive_candles(spark, data_dir))

"""Signals: the close, RSI and MACD histogram of candles past the warm-up period, with no buy or sell decision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.keys import candle_key
from wickline.functions.measures import is_signal
from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.schemas import CANDLE_KEY

PAYLOAD_SCHEMA = "key string, close double, rsi double, macd double"


def select_signals(
    indicators: DataFrame, *extra_columns: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Select the indicator rows that qualify as signals, with their string ``key`` and any ``extra_columns``."""
    return indicators.filter(is_signal(periods)).select(
        *CANDLE_KEY,
        candle_key().alias("key"),
        F.col("close").cast("double"),
        "rsi",
        "macd",
        *extra_columns
    )


def payload() -> Column:
    """Serialize a signal as single-line JSON without rounding. A null RSI is written as JSON null."""
    return F.to_json(
        F.struct("key", "close", "rsi", "macd"), {"ignoreNullFields": "false"}
    )

"""Column groups and explicit schemas shared by all jobs.

A *series* is one symbol at one level (``1m``, ``5m``, ...). A *candle* is identified by its series and start time.
It is sent many times while it is open; each of those messages is a *revision*, ordered by ``seq``.
Times are epoch milliseconds unless a column has the timestamp type.
"""

SERIES_KEY = ["symbol", "kline_level"]
CANDLE_KEY = [*SERIES_KEY, "start_time"]

PRICE_COLUMNS = ["open", "close", "high", "low"]
VOLUME_COLUMNS = ["volume", "quote_volume"]
AMOUNT_COLUMNS = [*PRICE_COLUMNS, *VOLUME_COLUMNS]
CANDLE_VALUE_COLUMNS = ["end_time", *AMOUNT_COLUMNS, "closed"]
CANDLE_COLUMNS = [*CANDLE_KEY, "seq", *CANDLE_VALUE_COLUMNS]

# ``macd`` is the histogram: the MACD line minus its signal line.
MACD_COLUMNS = ["ema12", "ema26", "macd_line", "signal_line", "macd"]
INDICATOR_COLUMNS = [*MACD_COLUMNS, "rsi"]

# State of the three EMAs before a candle is applied. Stored with the candle so a job can resume mid-series.
PRIOR_EMA_COLUMNS = ["prior_fast", "prior_slow", "prior_signal"]

# The candle table updates these as a group, including nulls. A write with a null ``n`` leaves them all unchanged.
DERIVED_COLUMNS = ["n", "prev_closed", *INDICATOR_COLUMNS, *PRIOR_EMA_COLUMNS]
STORE_COLUMNS = [*CANDLE_COLUMNS, *DERIVED_COLUMNS]

PRICE_TYPE = "decimal(18,8)"
VOLUME_TYPE = "decimal(28,8)"

# Multiplying a price by this factor gives an integer that fits in a bigint.
PRICE_SCALE_FACTOR = 10**8


def columns_to_ddl(columns: list[str], sql_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {sql_type}" for name in columns)


KEY_SCHEMA = "symbol string, kline_level string, start_time bigint"
AMOUNT_SCHEMA = f"{columns_to_ddl(PRICE_COLUMNS, PRICE_TYPE)}, {columns_to_ddl(VOLUME_COLUMNS, VOLUME_TYPE)}"
CANDLE_SCHEMA = (
    f"{KEY_SCHEMA}, seq bigint, end_time bigint, {AMOUNT_SCHEMA}, closed boolean"
)
STORE_SCHEMA = f"{CANDLE_SCHEMA}, n bigint, prev_closed boolean, {columns_to_ddl(INDICATOR_COLUMNS + PRIOR_EMA_COLUMNS, 'double')}"

RECORD_SCHEMA = (
    "seq bigint, topic string, msg_key string, received_at timestamp, value string"
)
# Both streaming sources emit each ``seq`` once. It orders records within a ``lane``: a broker partition, or an
# entire recording that has no lane values. ``place`` is the global order after the lanes are merged.
STREAM_SCHEMA = f"{RECORD_SCHEMA}, lane int, place bigint"
CELL_SCHEMA = (
    "put_seq bigint, row_key string, family string, qualifier string, cell_value string"
)
REQUEST_SCHEMA = "request_id bigint, candle_key string, kline_level string, minutes_back int, wanted array<string>"
ATTEMPT_SCHEMA = (
    "attempt_id bigint, signal_key string, seq bigint, attempted_at timestamp, "
    "delivered boolean, latency_ms int, error string"
)
SUBSCRIPTION_SCHEMA = "topic string, enabled boolean"

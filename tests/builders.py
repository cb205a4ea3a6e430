"""Builders for small test tables. All symbols, prices and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.sources.tables import SCHEMAS

MINUTE = 60_000

# 2024-01-01 00:00:00 UTC.
START_MS = 1_704_067_200_000


def to_decimal(value: object) -> Decimal:
    """Convert a number to a Decimal with eight decimal places."""
    return Decimal(f"{Decimal(str(value)):.8f}")


def to_timestamp(millis: float) -> datetime:
    """Convert epoch milliseconds to a UTC timestamp."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=millis)


def make_candle(
    n: int, open_price: object = 100, close: object = 101, **overrides: object
) -> dict:
    """Build the ``n``-th closed one-minute candle for symbol AAA, with optional column overrides."""
    start = overrides.get("start_time", START_MS + (n - 1) * MINUTE)
    open_price = to_decimal(open_price)
    close = to_decimal(close)
    columns = {
        "symbol": "AAA",
        "kline_level": "1m",
        "start_time": start,
        "seq": n,
        "end_time": start + MINUTE - 1,
    }
    prices = {
        "open": open_price,
        "close": close,
        "high": max(open_price, close),
        "low": min(open_price, close),
    }
    return (
        columns
        | prices
        | {"volume": to_decimal(10), "quote_volume": to_decimal(1000), "closed": True}
        | overrides
    )


def make_series(closes: list, **overrides: object) -> list[dict]:
    """Build consecutive candles that each open at the previous close; the first value is only the initial open."""
    return [
        make_candle(n, closes[n - 1], closes[n], **overrides)
        for n in range(1, len(closes))
    ]


def make_zigzag_series(length: int = 40, **overrides: object) -> list[dict]:
    """Build a series that oscillates around a slow upward trend."""
    return make_series(
        [100 + 7 * n % 11 + n // 4 for n in range(length + 1)], **overrides
    )


def make_hourly_series(length: int, **overrides: object) -> list[dict]:
    """Build the zigzag series with hourly candles so that it spans several days."""
    starts = range(START_MS, START_MS + length * 60 * MINUTE, 60 * MINUTE)
    return [
        row | {"kline_level": "1h", "start_time": start}
        for row, start in zip(make_zigzag_series(length, **overrides), starts)
    ]


def make_kline_message(row: dict) -> dict:
    """Convert a candle to a kline message with the standard field order."""
    amounts = {
        name: f"{row[name]:f}"
        for name in ("open", "close", "high", "low", "volume", "quote_volume")
    }
    times = {"t": row["start_time"], "T": row["end_time"], "i": row["kline_level"]}
    prices = {
        "o": amounts["open"],
        "c": amounts["close"],
        "h": amounts["high"],
        "l": amounts["low"],
    }
    other_fields = {
        "v": amounts["volume"],
        "x": row["closed"],
        "q": amounts["quote_volume"],
    }
    return {"e": "kline", "s": row["symbol"], "k": times | prices | other_fields}


def compact(value: object) -> str:
    """Serialize to JSON without whitespace or unnecessary escapes."""
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def make_feed_record(seq: int, value: dict | str | None, **overrides: object) -> dict:
    """Build a feed record from a candle or raw string, received ``seq`` seconds after ``START_MS``."""
    payload = compact(make_kline_message(value)) if isinstance(value, dict) else value
    received_at = to_timestamp(START_MS + seq % 10**6 * 1_000)
    return {
        "seq": seq,
        "topic": "feed",
        "msg_key": None,
        "received_at": received_at,
        "value": payload,
    } | overrides


def feed(values: list, first_seq: int = 1) -> list[dict]:
    """Build sequentially numbered feed records from candles or raw strings."""
    return [make_feed_record(seq, value) for seq, value in enumerate(values, first_seq)]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "candle_archive"
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a data directory; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)

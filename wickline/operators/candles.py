"""Candle table operations: write log compaction, lookups and change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.keys import candle_key, with_key_parts
from wickline.functions.times import MINUTE
from wickline.operators.blocks import Blocks
from wickline.schemas import (
    AMOUNT_COLUMNS,
    CANDLE_KEY,
    CANDLE_VALUE_COLUMNS,
    SERIES_KEY,
)


def latest_value_aggregates(columns: Sequence[str], order: str) -> list[Column]:
    """Build aggregates that select ``columns`` from the row with the highest value of the ``order`` expression.

    Aggregating each column separately, rather than as a struct, preserves hash aggregation and column pruning.
    """
    return [F.expr(f"max_by({name}, {order}) AS {name}") for name in columns]


def last_write(
    writes: DataFrame, order: str = "seq", key: Sequence[str] = tuple(CANDLE_KEY)
) -> DataFrame:
    """Deduplicate by key, keeping the latest write even if it contains nulls or reopens a closed candle."""
    return writes.groupBy(*key).agg(
        *latest_value_aggregates(
            [name for name in writes.columns if name not in key], order
        )
    )


def compact_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each candle, with its string ``key`` and the number of distinct ``writes``."""
    return (
        writes.groupBy(*CANDLE_KEY)
        .agg(
            *latest_value_aggregates(["seq", *CANDLE_VALUE_COLUMNS], "seq"),
            F.count_distinct("seq").alias("writes"),
        )
        .select(
            *CANDLE_KEY,
            candle_key().alias("key"),
            "seq",
            *CANDLE_VALUE_COLUMNS,
            "writes",
        )
    )


def scan_symbol(candles: DataFrame, symbol: str) -> DataFrame:
    """Return open, close and volume for an exact symbol match. The filter is pushed down to the file scan."""
    return candles.filter(F.col("symbol") == symbol).select(
        *CANDLE_KEY, "open", "close", "volume"
    )


def get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows of each series, ranked by ``recency`` starting at 1.

    Spark applies the limit within each task before the shuffle, so this stays cheap for long series.
    """
    recency = F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(F.desc("start_time"))
    )
    return df.withColumn("recency", recency).filter(F.col("recency") <= limit)


def build_previous_keys(requests: DataFrame) -> DataFrame:
    """Parse each request's key into symbol and time, and build the key ``minutes_back`` (default 1) earlier."""
    parsed_requests = with_key_parts(
        requests.select("request_id", "candle_key", "minutes_back").distinct()
    )
    previous_key = candle_key(f"start_time - coalesce(minutes_back, 1) * {MINUTE}L")
    return parsed_requests.select(
        "request_id", "symbol", "start_time", previous_key.alias("previous_key")
    )


def join_requested_candles(candles: DataFrame, requests: DataFrame) -> DataFrame:
    """Inner-join deduplicated requests to their candles, keeping all candle columns.

    Requests are skewed towards a few recent candles, so hot keys are salted across many tasks.
    """
    lookups = (
        with_key_parts(requests)
        .select("request_id", *CANDLE_KEY, "wanted")
        .dropna(subset=CANDLE_KEY)
        .distinct()
    )
    return Blocks.plan(lookups, CANDLE_KEY, "request_id").join(lookups, candles)


def lookup_candles(candles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``wanted`` columns (all if null or empty) for each request that matches a stored candle."""
    projections = [
        f"if(wanted IS NULL OR size(wanted) = 0 OR array_contains(wanted, '{name}'), {name}, NULL) AS {name}"
        for name in [*AMOUNT_COLUMNS, "closed"]
    ]
    return join_requested_candles(candles, requests).selectExpr(
        "request_id", *CANDLE_KEY, *projections
    )


def classify_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming candle with its upsert ``action``: inserted, updated or unchanged."""
    stored_values = stored.select(
        *CANDLE_KEY, F.struct(*CANDLE_VALUE_COLUMNS).alias("_stored")
    )
    action = (
        F.when(F.isnull("_stored"), "inserted")
        .when(F.col("_stored").eqNullSafe(F.struct(*CANDLE_VALUE_COLUMNS)), "unchanged")
        .otherwise("updated")
    )
    return (
        incoming.join(stored_values, CANDLE_KEY, "left")
        .withColumn("action", action)
        .drop("_stored")
    )

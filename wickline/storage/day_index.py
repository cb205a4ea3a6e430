"""Candle table index: a small metadata table with one row per series, date and partition directory.

It lists the partitions that make up the table and counts each series' candles and MACD lines after each date.
Readers filter the index to prune partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.frames import HISTORY_SLOTS
from wickline.schemas import SERIES_KEY, columns_to_ddl

_STATS_COLUMNS = ["candles", "macd_lines", "first_start", "first_stale"]
ENTRY_COLUMNS = [*SERIES_KEY, "date", "cold", "folder", *_STATS_COLUMNS]

# ``batches`` and ``upserts`` count the micro-batches and batch upserts applied to the table; all rows share the values.
INDEX_SCHEMA = (
    "symbol string, kline_level string, date date, cold boolean, folder string, "
    f"{columns_to_ddl([*_STATS_COLUMNS, 'newer_candles', 'newer_lines', 'batches', 'upserts'], 'bigint')}, recent boolean"
)

# Entries covering this many of a series' latest candles or MACD lines are flagged ``recent``. They have their own
# partition, so queries for recent data skip the index files for older dates.
RECENT_CANDLE_COUNT = HISTORY_SLOTS


def build_index_entries(candles: DataFrame) -> DataFrame:
    """Aggregate stored candles into ``ENTRY_COLUMNS``. The input must include ``date`` and ``folder`` columns."""
    return candles.groupBy(*SERIES_KEY, "date", "cold", "folder").agg(
        F.count("*").alias("candles"),
        F.count("macd_line").alias("macd_lines"),
        F.min("start_time").alias("first_start"),
        F.expr("min(if(stale_writes > 0, start_time, NULL)) AS first_stale"),
    )


def build_day_index(
    entries: DataFrame, batch_count: int, upsert_count: int
) -> DataFrame:
    """Add per-series counts of candles and MACD lines on later dates, the commit counts and the ``recent`` flag."""
    later_dates = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(-F.unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    count_columns = {"newer_candles": "candles", "newer_lines": "macd_lines"}
    totals = entries.withColumns(
        {
            name: F.nvl(F.sum(source).over(later_dates), F.lit(0))
            for name, source in count_columns.items()
        }
    )
    index = totals.selectExpr(
        "*", f"{batch_count}L AS batches", f"{upsert_count}L AS upserts"
    )
    return index.withColumn(
        "recent",
        _within_candle_limit(RECENT_CANDLE_COUNT)
        | _within_macd_line_limit(RECENT_CANDLE_COUNT),
    )


def _within_candle_limit(count: int) -> Column:
    return F.col("newer_candles") < count


def _within_macd_line_limit(count: int) -> Column:
    # Include one extra, since a streaming update may still null the MACD line of a series' latest stored candle.
    return (F.col("macd_lines") > 0) & (F.col("newer_lines") <= count)


def contains_latest_candles(count: int) -> Column:
    """Return a predicate for index entries whose date contains any of the series' latest ``count`` candles."""
    return _within_candle_limit(count) & (
        F.col("recent") | F.lit(count > RECENT_CANDLE_COUNT)
    )


def contains_latest_macd_lines(count: int) -> Column:
    """Return a predicate for entries covering the series' latest ``count`` MACD lines, skipping dates with none."""
    return _within_macd_line_limit(count) & (
        F.col("recent") | F.lit(count > RECENT_CANDLE_COUNT)
    )

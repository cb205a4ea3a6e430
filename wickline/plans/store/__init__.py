"""Candle table queries: compaction, key lookups, feed merges, and wide-column import and export."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import keys
from wickline.jobs import migration, upkeep
from wickline.jobs.backfill import validated_candles
from wickline.operators import candles, cells
from wickline.operators.indicators import INDICATOR_INPUTS, compute_indicators
from wickline.plans.shared import (
    REFERENCE_SYMBOL,
    read_feed_records,
    load_archive_candles,
)
from wickline.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS, INDICATOR_COLUMNS
from wickline.sources.tables import read_table
from wickline.storage.candle_store import CandleStore, to_candle_only_writes
from wickline.storage.outputs import publish
from wickline.storage.scratch import generate_unique_path


def candle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the candle write log into a table using last-write-wins semantics."""
    compacted_df = candles.compact_writes(read_table(spark, data_dir, "candle_archive"))
    return publish(
        compacted_df, generate_unique_path(spark, "candles"), order_by=CANDLE_KEY
    )


def candle_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the string key that readers and receivers use to identify each stored candle."""
    return load_archive_candles(spark, data_dir).select(
        *CANDLE_KEY, keys.candle_key().alias("key")
    )


def previous_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each requested key into symbol and time, and build the key ``minutes_back`` minutes earlier."""
    return candles.build_previous_keys(read_table(spark, data_dir, "lookup_requests"))


def candle_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored candle for each request and return the requested columns."""
    return candles.lookup_candles(
        load_archive_candles(spark, data_dir),
        read_table(spark, data_dir, "lookup_requests"),
    )


def symbol_scan(
    spark: SparkSession, data_dir: str, symbol: str = REFERENCE_SYMBOL
) -> DataFrame:
    """Return the open, close and volume of all candles for one symbol."""
    return candles.scan_symbol(load_archive_candles(spark, data_dir), symbol)


def latest_candles(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Return the latest ``count`` candles per series, ranked newest first."""
    latest_df = candles.get_latest_rows(load_archive_candles(spark, data_dir), count)
    return latest_df.select(*CANDLE_KEY, "recency", "open", "close", "volume")


def candle_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a table of archived candles and return each candle with its merge action."""
    output_dir = generate_unique_path(spark, "merge")
    store = CandleStore(spark, f"{output_dir}/candles")
    store.add(to_candle_only_writes(load_archive_candles(spark, data_dir)))
    changes_df = upkeep.merge_candles(
        store, validated_candles(read_feed_records(spark, data_dir), output_dir)
    )
    merged_df = store.read().select(*CANDLE_KEY, *CANDLE_VALUE_COLUMNS)
    return merged_df.join(
        changes_df.select(*CANDLE_KEY, "action"), CANDLE_KEY, "left"
    ).fillna("kept", "action")


def indicator_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the archive's indicator table and return the rewritten rows."""
    output_dir = generate_unique_path(spark, "refresh")
    store = CandleStore(spark, f"{output_dir}/candles")
    upkeep.load_store(store, load_archive_candles(spark, data_dir))
    rewritten_df = upkeep.refresh_indicators(
        store, validated_candles(read_feed_records(spark, data_dir), output_dir)
    )
    return rewritten_df.select(
        *CANDLE_KEY, "close", "n", "prev_closed", *INDICATOR_COLUMNS, "was_stored"
    )


def formatted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export times, gains and indicators as JSON Lines in the store's number formats, and read them back."""
    indicators_df = compute_indicators(
        load_archive_candles(spark, data_dir).select(*INDICATOR_INPUTS, "end_time")
    )
    return publish(
        cells.formatted(indicators_df),
        generate_unique_path(spark, "formatted"),
        file_format="json",
    )


def store_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as wide-column cells. Indicator cells are written as strings and returned as numbers."""
    exported_df = migration.export_cells(
        read_feed_records(spark, data_dir), generate_unique_path(spark, "cell-export")
    )
    cell_value_expr = "if(indicator IS NULL, cell_value, NULL) AS cell_value"
    return exported_df.selectExpr(
        *CANDLE_KEY, "family", "qualifier", "row_key", cell_value_expr, "indicator"
    )


def store_cell_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy store's cells into a typed candle table, including candles with colliding row keys."""
    return migration.import_cells(
        read_table(spark, data_dir, "store_cells"),
        generate_unique_path(spark, "cell-import"),
    )


def indicator_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy store's partial indicator writes into one row per key."""
    return cells.merge_indicator_cells(read_table(spark, data_dir, "store_cells"))

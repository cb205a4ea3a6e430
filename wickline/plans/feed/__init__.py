"""Batch queries over the recorded feed: decoding, backfills and traffic statistics."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.backfill import backfill_indicators, backfill_signals
from wickline.operators import messages, traffic
from wickline.operators.indicators import INDICATOR_INPUTS
from wickline.operators.revisions import compute_live_indicators
from wickline.plans.shared import (
    materialize_distinct_revisions,
    read_feed_records,
    read_feed_revisions,
)
from wickline.schemas import CANDLE_KEY, INDICATOR_COLUMNS
from wickline.storage.outputs import publish
from wickline.storage.scratch import generate_unique_path


def kline_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the event type and kline fields of every JSON message as unvalidated strings."""
    return messages.extract_raw_fields(read_feed_records(spark, data_dir))


def kline_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return every record's reject reason (null for valid kline messages)."""
    output_dir = generate_unique_path(spark, "kline-filter")
    decoded = messages.clear_valid_raw_text(
        messages.decode(read_feed_records(spark, data_dir))
    )
    validation_results = publish(
        decoded.select("seq", "topic", "value", "reject_reason").distinct(),
        f"{output_dir}/verdicts",
    )
    publish(
        validation_results.filter("reject_reason IS NOT NULL"),
        f"{output_dir}/quarantine",
    )
    return validation_results.drop("value")


def candle_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid messages as deduplicated, typed candle revisions."""
    return read_feed_revisions(spark, data_dir).distinct()


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the feed, with the first and last occurrence of each."""
    return messages.profile_fields(read_feed_records(spark, data_dir))


def indicator_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table of candles, history and indicators from the full feed, and return it without ``history``."""
    return backfill_indicators(
        read_feed_records(spark, data_dir), generate_unique_path(spark, "backfill")
    ).drop("history")


def signal_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill JSON signals from the full feed, one per candle past the warm-up period."""
    return backfill_signals(
        read_feed_records(spark, data_dir), generate_unique_path(spark, "backfill")
    )


def indicator_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming job's output for every message in one batch, for backlogs too large to stream."""
    df = compute_live_indicators(
        materialize_distinct_revisions(spark, data_dir, INDICATOR_INPUTS)
    )
    return df.select(
        "seq",
        *CANDLE_KEY,
        "close",
        "closed",
        "late",
        "n",
        "prev_closed",
        *INDICATOR_COLUMNS,
        "is_signal",
    )


def feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail arrival lag of closed candles per topic and hour."""
    return traffic.compute_lag_quantiles(
        read_feed_revisions(spark, data_dir, "topic", "received_at")
    )


def distinct_candle_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall distinct candle and symbol counts from stored hourly sketches."""
    sketches = traffic.build_hourly_sketches(
        read_feed_revisions(spark, data_dir, "received_at")
    )
    return traffic.estimate_distinct_counts(
        publish(sketches, generate_unique_path(spark, "sketches"))
    )


def heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for at least 2% of each hour's messages."""
    return traffic.heavy_symbols(read_feed_revisions(spark, data_dir, "received_at"))

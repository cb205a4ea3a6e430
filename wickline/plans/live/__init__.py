"""Queries that run a streaming job over the entire recorded feed and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.keys import candle_key
from wickline.jobs.backfill import validated_candles
from wickline.jobs.upkeep import refresh_indicators, repair_late_indicators
from wickline.models import direction
from wickline.operators.signals import PAYLOAD_SCHEMA
from wickline.plans.shared import (
    REFERENCE_SYMBOL,
    run_until_drained,
    split_feed_records,
    read_feed_stream,
    load_archive_candles,
    read_scaled_feed_stream,
)
from wickline.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS, INDICATOR_COLUMNS
from wickline.sources.replay import FileStreamInbox
from wickline.sources.tables import read_table
from wickline.storage.scratch import generate_unique_path
from wickline.streaming.alerts import CrossoverAlerts, DirectionScoringJob
from wickline.streaming.candle_events import (
    CandleRollup,
    ClosedCandles,
    LevelConsistencyJob,
)
from wickline.streaming.monitors import FeedHealth, FeedSessions, RawLandingJob


def kline_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw records from the enabled topics into a date-partitioned landing directory."""
    job = RawLandingJob(
        spark,
        generate_unique_path(spark, "landing"),
        read_table(spark, data_dir, "subscriptions"),
    )
    run_until_drained(job.start, read_scaled_feed_stream(spark, data_dir))
    return job.read().select("seq", "topic", "value", "received_date")


def stream_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream to the first closed revision of each candle."""
    job = ClosedCandles(spark, generate_unique_path(spark, "closed"))
    run_until_drained(job.start, read_scaled_feed_stream(spark, data_dir))
    return job.table.read().drop("received_at")


def stream_candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate streaming one-minute revisions into 30-minute candles."""
    job = CandleRollup(spark, generate_unique_path(spark, "rollup"))
    run_until_drained(job.start, read_scaled_feed_stream(spark, data_dir))
    return job.table.read()


def stream_level_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streaming one-minute candle to the five-minute candle that contains it."""
    closed_candle_job = ClosedCandles(spark, generate_unique_path(spark, "closed"))
    consistency_job = LevelConsistencyJob(spark, generate_unique_path(spark, "levels"))
    run_until_drained(closed_candle_job.start, read_scaled_feed_stream(spark, data_dir))
    run_until_drained(consistency_job.start, closed_candle_job.table.follow())
    return consistency_job.table.read()


def stream_crossover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each candle that closes with a MACD crossover."""
    job = CrossoverAlerts(spark, generate_unique_path(spark, "alerts"))
    run_until_drained(job.start, read_feed_stream(spark, data_dir))
    return job.table.read()


def stream_direction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming signals with a direction model trained on the archive."""
    output_dir = generate_unique_path(spark, "scores")
    train_df, _ = direction.split_by_time(
        direction.build_labelled_examples(load_archive_candles(spark, data_dir))
    )
    direction.DirectionModel.fit(train_df).save(spark, f"{output_dir}/model")
    job = DirectionScoringJob(spark, output_dir, f"{output_dir}/model")
    run_until_drained(job.start, read_feed_stream(spark, data_dir))
    return job.table.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and rejected record counts per topic over sliding ten-minute windows."""
    job = FeedHealth(spark, generate_unique_path(spark, "health"))
    run_until_drained(job.start, read_scaled_feed_stream(spark, data_dir))
    return job.table.read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed by symbol, ending a session after more than 90 seconds of inactivity."""
    job = FeedSessions(spark, generate_unique_path(spark, "sessions"))
    run_until_drained(job.start, read_scaled_feed_stream(spark, data_dir))
    return job.table.read()

"""Audit queries for gaps, invalid candles, feed revisions, key collisions and outages."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import cells, quality, revisions
from wickline.operators.indicators import INDICATOR_INPUTS
from wickline.plans.shared import materialize_distinct_revisions, load_archive_candles
from wickline.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS
from wickline.sources.tables import read_table


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing time ranges in each series so they can be backfilled."""
    return quality.find_gaps(load_archive_candles(spark, data_dir))


def candle_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every data quality check that each stored candle fails."""
    return quality.audit_candles(load_archive_candles(spark, data_dir))


def level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored higher-interval candle against the roll-up of its one-minute candles."""
    return quality.reconcile_levels(load_archive_candles(spark, data_dir))


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resends, late arrivals, post-close corrections and reopening for each candle in the feed."""
    return revisions.audit_revisions(
        materialize_distinct_revisions(
            spark, data_dir, CANDLE_KEY + CANDLE_VALUE_COLUMNS
        )
    )


def signal_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each candle's live signals drift before its final revision."""
    return revisions.compute_signal_drift(
        materialize_distinct_revisions(spark, data_dir, INDICATOR_INPUTS)
    )


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy store rows where candles overwrote each other because they shared a 12-hour row key."""
    return cells.find_key_collisions(read_table(spark, data_dir, "store_cells"))
